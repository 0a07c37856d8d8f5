"""Gold layer: daily city statistics, rankings and regional summaries from Silver.

A day is the UTC date of ``ingestion_timestamp`` (the grid hour), so each grid hour
weighs the same. Exact repeated Silver rows, left by repeated append runs, count once.
Per-city-day statistics run in the stage that removes the repeats: the rows are hashed
once on (city_name, day) and every later aggregation reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.times import utc_date
from meteolake.operators.common import GRID_DAY, silver_analysis_rows

DEFAULT_RANK_DEPTH = 5
DEFAULT_WET_THRESHOLD = 0.5


def daily_temperature(silver: DataFrame) -> DataFrame:
    """Per city and day: min, max and mean temperature, rows and distinct grid hours."""
    rows = silver_analysis_rows(silver)
    return (rows.groupBy("city_name", GRID_DAY)
            .agg(F.min("temp_celsius").alias("temp_min"),
                 F.max("temp_celsius").alias("temp_max"),
                 F.avg("temp_celsius").alias("temp_mean"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("ingestion_timestamp").alias("hours"))
            .withColumnRenamed(GRID_DAY, "day"))


def city_ranking(daily: DataFrame, depth: int = DEFAULT_RANK_DEPTH,
                 cities: DataFrame | None = None) -> DataFrame:
    """Per day, the ``depth`` warmest and coldest cities by daily mean temperature.

    Ties go to the smaller city name in binary order. ``cities``, a one-column
    ``city_name`` table such as a regional list, limits the ranking to those cities.
    The row-number filter becomes a per-partition top-k before the shuffle.
    """
    if cities is not None:
        daily = daily.join(cities.select("city_name").distinct(), "city_name", "left_semi")
    sides = []
    for side, order in (("warmest", F.col("temp_mean").desc()),
                        ("coldest", F.col("temp_mean").asc())):
        w = Window.partitionBy("day").orderBy(order, F.col("city_name").asc())
        sides.append(daily.select("day", "city_name", "temp_mean",
                                  F.row_number().over(w).alias("rank"))
                     .filter(F.col("rank") <= depth)
                     .withColumn("side", F.lit(side)))
    ranked = sides[0].unionByName(sides[1])
    return ranked.select("day", "side", F.col("rank").cast("int"), "city_name", "temp_mean")


def wind_cloud(silver: DataFrame) -> DataFrame:
    """Per city and day: wind and cloud statistics and the gap to the day's all-row mean."""
    rows = silver_analysis_rows(silver)
    per_city = (rows.groupBy("city_name", GRID_DAY)
                .agg(F.avg("wind_speed_m_s").alias("wind_mean"),
                     F.max("wind_speed_m_s").alias("wind_max"),
                     F.max("wind_gust_m_s").alias("gust_max"),
                     F.avg("cloud_cover_percent").alias("cloud_mean"),
                     F.sum("wind_speed_m_s").alias("_wind_sum"),
                     F.count("wind_speed_m_s").alias("_wind_n"),
                     F.sum("cloud_cover_percent").alias("_cloud_sum"),
                     F.count("cloud_cover_percent").alias("_cloud_n")))
    # The day's mean over all rows: sums of the per-city partial sums. The window holds
    # one row per city of that day.
    day = Window.partitionBy(GRID_DAY)
    day_wind = F.sum("_wind_sum").over(day) / F.sum("_wind_n").over(day)
    day_cloud = F.sum("_cloud_sum").over(day) / F.sum("_cloud_n").over(day)
    return per_city.select(
        "city_name", F.col(GRID_DAY).alias("day"), "wind_mean", "wind_max", "gust_max",
        "cloud_mean",
        (F.col("wind_mean") - day_wind).alias("wind_gap"),
        (F.col("cloud_mean") - day_cloud).alias("cloud_gap"))


def precipitation(silver: DataFrame, threshold: float = DEFAULT_WET_THRESHOLD) -> DataFrame:
    """Per city and day: mean and max rain probability and hours at or above a threshold."""
    rows = silver_analysis_rows(silver)
    wet_hour = F.when(F.col("precipitation_probability") >= F.lit(threshold),
                      F.col("ingestion_timestamp"))
    return (rows.groupBy("city_name", GRID_DAY)
            .agg(F.avg("precipitation_probability").alias("pop_mean"),
                 F.max("precipitation_probability").alias("pop_max"),
                 F.count_distinct(wet_hour).alias("wet_hours"))
            .withColumnRenamed(GRID_DAY, "day"))


def with_region(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach ``region`` by exact country code; unknown or null countries get null.

    The region table is a small dimension; Spark broadcasts it when its size estimate is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    dim = regions.select(F.col("country").alias("_rc"), F.col("region"))
    return (rows.join(dim, rows["country"] == dim["_rc"], "left").drop("_rc"))


def regional_climate(silver: DataFrame, regions: DataFrame) -> DataFrame:
    """City count and mean temperature, humidity, pressure and wind by region and country.

    ``level`` 0 is one row per (region, country), 1 a region subtotal and 2 the grand
    total. ``grouping_id`` tells a subtotal from a genuinely null region or country.
    """
    rows = with_region(silver_analysis_rows(silver, by_city_day=False), regions)
    agg = (rows.rollup("region", "country")
           .agg(F.grouping_id().alias("_gid"),
                F.count_distinct("city_name").alias("cities"),
                F.avg("temp_celsius").alias("temp_mean"),
                F.avg("humidity_percent").alias("humidity_mean"),
                F.avg("pressure_hpa").alias("pressure_mean"),
                F.avg("wind_speed_m_s").alias("wind_mean")))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)).cast("int")
    return agg.select("region", "country", level.alias("level"), "cities", "temp_mean",
                      "humidity_mean", "pressure_mean", "wind_mean")


CITY_WEATHER_SCHEMA = T.StructType(
    [T.StructField("city_name", T.StringType()), T.StructField("day", T.DateType()), T.StructField("hours", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in (
        "temp_min", "temp_max", "temp_mean", "humidity_mean", "wind_mean", "wind_max", "cloud_mean", "pop_mean",
        "pop_max")])


def daily_city_weather(silver: DataFrame) -> DataFrame:
    """Per city and UTC day: hours, temperature range and mean, humidity, wind, clouds and rain chance."""
    wind, rain = F.col("wind_speed_m_s"), F.col("precipitation_probability")
    return (silver.groupBy("city_name", utc_date("ingestion_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.min("temp_celsius").alias("temp_min"), F.max("temp_celsius").alias("temp_max"),
                 F.avg("temp_celsius").alias("temp_mean"), F.avg("humidity_percent").alias("humidity_mean"),
                 F.avg(wind).alias("wind_mean"), F.max(wind).alias("wind_max"),
                 F.avg("cloud_cover_percent").alias("cloud_mean"),
                 F.avg(rain).alias("pop_mean"), F.max(rain).alias("pop_max")))


# Reference SQL (DuckDB, session zone UTC, tables as views) stating what each Gold query
# returns; the test suite compares the DataFrame results with it.

SILVER_DISTINCT_ROWS_SQL = """
SELECT DISTINCT * FROM silver_forecasts WHERE ingestion_timestamp IS NOT NULL
"""

DAILY_TEMPERATURE_SQL = f"""
WITH r AS ({SILVER_DISTINCT_ROWS_SQL})
SELECT city_name, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS day,
       min(temp_celsius) AS temp_min, max(temp_celsius) AS temp_max,
       avg(temp_celsius) AS temp_mean, count(*) AS rows,
       count(DISTINCT ingestion_timestamp) AS hours
FROM r GROUP BY 1, 2
"""

CITY_RANKING_SQL = f"""
WITH d AS ({DAILY_TEMPERATURE_SQL}),
ranked AS (
  SELECT day, 'warmest' AS side,
         row_number() OVER (PARTITION BY day ORDER BY temp_mean DESC, city_name) AS rank,
         city_name, temp_mean FROM d
  UNION ALL
  SELECT day, 'coldest' AS side,
         row_number() OVER (PARTITION BY day ORDER BY temp_mean ASC, city_name) AS rank,
         city_name, temp_mean FROM d)
SELECT day, side, CAST(rank AS INTEGER) AS rank, city_name, temp_mean FROM ranked WHERE rank <= 5
"""

WIND_CLOUD_SQL = f"""
WITH r AS (SELECT *, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS d
           FROM ({SILVER_DISTINCT_ROWS_SQL})),
day_mean AS (SELECT d, avg(wind_speed_m_s) AS dw, avg(cloud_cover_percent) AS dc
             FROM r GROUP BY d)
SELECT city_name, r.d AS day, avg(wind_speed_m_s) AS wind_mean, max(wind_speed_m_s) AS wind_max,
       max(wind_gust_m_s) AS gust_max, avg(cloud_cover_percent) AS cloud_mean,
       avg(wind_speed_m_s) - any_value(dw) AS wind_gap,
       avg(cloud_cover_percent) - any_value(dc) AS cloud_gap
FROM r JOIN day_mean USING (d) GROUP BY city_name, r.d
"""

PRECIPITATION_SQL = f"""
WITH r AS ({SILVER_DISTINCT_ROWS_SQL})
SELECT city_name, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS day,
       avg(precipitation_probability) AS pop_mean, max(precipitation_probability) AS pop_max,
       count(DISTINCT CASE WHEN precipitation_probability >= 0.5 THEN ingestion_timestamp END)
         AS wet_hours
FROM r GROUP BY 1, 2
"""

REGIONAL_CLIMATE_SQL = f"""
WITH r AS (SELECT s.*, c.region FROM ({SILVER_DISTINCT_ROWS_SQL}) s
           LEFT JOIN country_regions c ON s.country = c.country)
SELECT region, country,
       CAST(CASE grouping(region, country) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
         AS level,
       count(DISTINCT city_name) AS cities, avg(temp_celsius) AS temp_mean,
       avg(humidity_percent) AS humidity_mean, avg(pressure_hpa) AS pressure_mean,
       avg(wind_speed_m_s) AS wind_mean
FROM r GROUP BY ROLLUP (region, country)
"""
