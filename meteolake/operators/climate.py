"""Climate analytics over Silver: rolling means, streaks, conditions, profiles, outliers.

All of them count exact repeated Silver rows once and take the day as the UTC date of
the grid hour. Windows are partitioned by city over the per-city-day table, which holds
one row per calendar day, so no window partition grows with the raw row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_hour_of_day
from meteolake.operators.common import GRID_DAY, silver_analysis_rows
from meteolake.operators.gold import with_region

ROLLING_DAYS = 7
DEFAULT_MIN_COLD_DAYS = 3
ANOMALY_SIGMAS = 3.0
TOP_WINDIEST = 10
HOURS_PER_DAY = 24


def rolling_daily_mean(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Mean of a city's daily means over the calendar days ``day - days + 1`` to ``day``."""
    w = (Window.partitionBy("city_name").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("city_name", "day",
                        F.avg("temp_mean").over(w).alias("window_mean"),
                        F.count(F.lit(1)).over(w).cast("int").alias("window_days"))


def cold_spells(daily: DataFrame, min_days: int = DEFAULT_MIN_COLD_DAYS) -> DataFrame:
    """Maximal runs of consecutive days whose maximum stayed below freezing.

    Gaps and islands: consecutive cold days share ``unix_date(day) - row_number``.
    """
    cold = daily.filter(F.col("temp_max") < 0).select("city_name", "day", "temp_max")
    w = Window.partitionBy("city_name").orderBy("day")
    runs = cold.withColumn("_run", F.unix_date("day") - F.row_number().over(w))
    return (runs.groupBy("city_name", "_run")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 F.min("temp_max").alias("coldest"))
            .filter(F.col("days") >= min_days)
            .select("city_name", "start_day", "end_day", "days", "coldest"))


def condition_frequency(silver: DataFrame) -> DataFrame:
    """Per city and day: the most frequent condition (ties to the smallest) and the count."""
    rows = silver_analysis_rows(silver).filter(F.col("weather_main").isNotNull())
    per_cond = (rows.groupBy("city_name", GRID_DAY, "weather_main")
                .agg(F.count(F.lit(1)).alias("_n")))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("weather_main").alias("w")))
    return (per_cond.groupBy("city_name", GRID_DAY)
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("conditions"))
            .select("city_name", F.col(GRID_DAY).alias("day"),
                    F.col("_b.w").alias("dominant"), (-F.col("_b.neg")).alias("dominant_rows"),
                    "conditions"))


def hour_completeness(silver: DataFrame) -> DataFrame:
    """Per city and day: hours with a row, and the UTC hours 0-23 that have none."""
    rows = silver_analysis_rows(silver)
    per_day = (rows.groupBy("city_name", GRID_DAY)
               .agg(F.collect_set(utc_hour_of_day("ingestion_timestamp")).alias("_h")))
    all_hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
    return per_day.select(
        "city_name", F.col(GRID_DAY).alias("day"),
        F.size("_h").cast("int").alias("hours_present"),
        F.array_except(all_hours, F.col("_h")).alias("missing_hours"))


def local_hour_profile(silver: DataFrame) -> DataFrame:
    """Mean temperature per city by hour of the local day (UTC hour plus city offset)."""
    rows = silver_analysis_rows(silver, by_city_day=False) \
        .filter(F.col("timezone_offset_seconds").isNotNull())
    local_secs = F.unix_seconds("ingestion_timestamp") + F.col("timezone_offset_seconds")
    local_hour = (F.pmod(local_secs, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")
    return (rows.groupBy("city_name", local_hour.alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("temp_celsius").alias("temp_mean")))


def temperature_anomalies(silver: DataFrame, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Distinct rows at least ``sigmas`` sample deviations from their city's mean.

    Per-city statistics are a small table joined back on the city name; Spark broadcasts
    it when its estimated size is under the broadcast threshold.
    """
    rows = silver_analysis_rows(silver, by_city_day=False)
    stats = (rows.groupBy("city_name")
             .agg(F.avg("temp_celsius").alias("_mean"), F.stddev_samp("temp_celsius").alias("_sd"),
                  F.count(F.lit(1)).alias("_n"))
             .filter((F.col("_n") >= 2) & (F.col("_sd") > 0)))
    z = (F.col("temp_celsius") - F.col("_mean")) / F.col("_sd")
    return (rows.join(stats, "city_name")
            .filter(F.abs(F.col("temp_celsius") - F.col("_mean")) >= F.lit(sigmas) * F.col("_sd"))
            .select("city_name", "ingestion_timestamp", "forecast_timestamp", "temp_celsius",
                    z.alias("z")))


def top_windiest(silver: DataFrame, n: int = TOP_WINDIEST) -> DataFrame:
    """The ``n`` city-hours with the strongest forecast wind, ranked.

    ``orderBy`` then ``limit`` plans as a per-partition top-n, so only ``n`` rows per
    partition reach the final sort.
    """
    rows = silver_analysis_rows(silver, by_city_day=False) \
        .filter(F.col("wind_speed_m_s").isNotNull())
    order: list[Column] = [F.col("wind_speed_m_s").desc(), F.col("city_name").asc(),
                           F.col("ingestion_timestamp").asc(), F.col("forecast_timestamp").asc()]
    top = rows.orderBy(*order).limit(n).select(
        "city_name", "ingestion_timestamp", "forecast_timestamp", "wind_speed_m_s")
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))
    return ranked.select("rank", "city_name", "ingestion_timestamp", "forecast_timestamp",
                         "wind_speed_m_s")


def temperature_quantiles(silver: DataFrame, regions: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per region and day.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``n / accuracy``) and merges partial summaries across partitions.
    """
    rows = with_region(silver_analysis_rows(silver, by_city_day=False), regions)
    q = F.percentile_approx("temp_celsius", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy("region", GRID_DAY)
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
            .select("region", F.col(GRID_DAY).alias("day"),
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"), "rows"))


# Reference SQL (DuckDB, session zone UTC, tables as views) stating what each climate
# query returns; the test suite compares the DataFrame results with it.

_ROWS_SQL = """
SELECT *, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS d
FROM (SELECT DISTINCT * FROM silver_forecasts WHERE ingestion_timestamp IS NOT NULL)
"""

_DAILY_SQL = f"""
SELECT city_name, d AS day, avg(temp_celsius) AS temp_mean, max(temp_celsius) AS temp_max
FROM ({_ROWS_SQL}) GROUP BY city_name, d
"""

ROLLING_DAILY_MEAN_SQL = f"""
SELECT city_name, day,
       avg(temp_mean) OVER w AS window_mean, CAST(count(*) OVER w AS INTEGER) AS window_days
FROM ({_DAILY_SQL})
WINDOW w AS (PARTITION BY city_name ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

COLD_SPELLS_SQL = f"""
WITH c AS (SELECT city_name, day, temp_max,
                  date_diff('day', DATE '1970-01-01', day)
                  - row_number() OVER (PARTITION BY city_name ORDER BY day) AS run
           FROM ({_DAILY_SQL}) WHERE temp_max < 0)
SELECT city_name, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days,
       min(temp_max) AS coldest
FROM c GROUP BY city_name, run HAVING count(*) >= 3
"""

CONDITION_FREQUENCY_SQL = f"""
WITH c AS (SELECT city_name, d, weather_main, count(*) AS n FROM ({_ROWS_SQL})
           WHERE weather_main IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city_name, d ORDER BY n DESC, weather_main) AS k,
             count(*) OVER (PARTITION BY city_name, d) AS conditions FROM c)
SELECT city_name, d AS day, weather_main AS dominant, n AS dominant_rows, conditions
FROM r WHERE k = 1
"""

HOUR_COMPLETENESS_SQL = f"""
WITH h AS (SELECT city_name, d, list(DISTINCT CAST(hour(timezone('UTC', ingestion_timestamp))
                                                 AS INTEGER)) AS hs
           FROM ({_ROWS_SQL}) GROUP BY city_name, d)
SELECT city_name, d AS day, CAST(len(hs) AS INTEGER) AS hours_present,
       list_filter(list_transform(range(24), lambda x: CAST(x AS INTEGER)),
                   lambda x: NOT list_contains(hs, x)) AS missing_hours
FROM h
"""

LOCAL_HOUR_PROFILE_SQL = f"""
SELECT city_name,
       CAST(((epoch(ingestion_timestamp)::BIGINT + timezone_offset_seconds) % 86400 + 86400)
            % 86400 // 3600 AS INTEGER) AS local_hour,
       count(*) AS rows, avg(temp_celsius) AS temp_mean
FROM ({_ROWS_SQL}) WHERE timezone_offset_seconds IS NOT NULL GROUP BY 1, 2
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH r AS ({_ROWS_SQL}),
s AS (SELECT city_name, avg(temp_celsius) AS m, stddev_samp(temp_celsius) AS sd, count(*) AS n
      FROM r GROUP BY city_name HAVING count(*) >= 2 AND stddev_samp(temp_celsius) > 0)
SELECT city_name, ingestion_timestamp, forecast_timestamp, temp_celsius,
       (temp_celsius - m) / sd AS z
FROM r JOIN s USING (city_name) WHERE abs(temp_celsius - m) >= 3 * sd
"""

TOP_WINDIEST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY wind_speed_m_s DESC, city_name, ingestion_timestamp,
                                        forecast_timestamp) AS INTEGER) AS rank,
       city_name, ingestion_timestamp, forecast_timestamp, wind_speed_m_s
FROM ({_ROWS_SQL}) WHERE wind_speed_m_s IS NOT NULL
ORDER BY rank LIMIT 10
"""
