"""One hourly weather series per city from observations and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.times import SECONDS_PER_HOUR
from meteolake.operators import responses, verification

KEY = ["city_name", "hour_ts"]
VALUES = ["temp_celsius", "wind_speed_m_s"]
MAX_GAP = 6


def hourly_weather(bronze: DataFrame, current: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Per city and UTC hour the last observation, else the newest forecast, else a line between neighbours.

    Gaps of up to ``max_gap`` hours are filled. Rows are reduced to one per city and hour before the
    neighbours are looked up.
    """
    observed = (responses.current_observations(current).where("temp_celsius between -100 and 70")
                .groupBy("city_name", F.date_trunc("hour", "observed_at").alias("hour_ts"))
                .agg(F.max_by(F.struct(*VALUES), F.struct("observed_at", "response_id")).alias("observed")))
    runs = (verification.forecast_rows(bronze, ["city_name", "ingestion_timestamp", "file_written_at", *VALUES])
            .groupBy("city_name", F.date_trunc("hour", "ingestion_timestamp").alias("hour_ts"), "file_written_at")
            .agg(*[F.avg(v).alias(v) for v in VALUES]))
    forecast = runs.groupBy(*KEY).agg(F.max_by(F.struct(*VALUES), "file_written_at").alias("forecast"))
    known = observed.join(forecast, KEY, "full").select(
        *KEY, F.when(F.col("observed").isNotNull(), "observed").otherwise("forecast").alias("source"),
        F.coalesce("observed", "forecast").alias("now"))
    in_order = Window.partitionBy("city_name").orderBy("hour_ts")
    steps = known.select(
        *KEY, "source", "now", F.lead("now").over(in_order).alias("then"),
        ((F.unix_seconds(F.lead("hour_ts").over(in_order)) - F.unix_seconds("hour_ts")) / SECONDS_PER_HOUR)
        .cast("int").alias("hours"))
    filled = F.when(F.col("hours").between(2, max_gap + 1), F.sequence(F.lit(0), F.col("hours") - 1))
    series = steps.withColumn("step", F.explode(F.coalesce(filled, F.array(F.lit(0)))))
    between = F.col("step") > 0

    def value(name):
        now, then = F.col("now")[name], F.col("then")[name]
        return F.when(between, now + (then - now) * F.col("step") / F.col("hours")).otherwise(now).alias(name)

    return series.select(
        "city_name", F.timestamp_seconds(F.unix_seconds("hour_ts") + F.col("step") * SECONDS_PER_HOUR).alias("hour_ts"),
        F.when(between, "interpolated").otherwise(F.col("source")).alias("source"), *[value(v) for v in VALUES])


# Reference SQL (DuckDB, session zone UTC, tables as views).

HOURLY_WEATHER_SQL = f"""
WITH o AS (SELECT city_name, date_trunc('hour', observed_at) AS hour_ts, 'observed' AS source, temp_celsius, wind_speed_m_s
           FROM ({responses.OBSERVATIONS_SQL}) WHERE temp_celsius BETWEEN -100 AND 70
           QUALIFY row_number() OVER (PARTITION BY city_name, date_trunc('hour', observed_at)
                                      ORDER BY observed_at DESC, response_id DESC) = 1),
r AS (SELECT *, date_trunc('hour', ingestion_timestamp) AS hour_ts FROM ({verification.FORECAST_ROWS_SQL})),
n AS (SELECT * FROM r QUALIFY file_written_at = max(file_written_at) OVER (PARTITION BY city_name, hour_ts)),
k AS (SELECT * FROM o UNION ALL
      SELECT city_name, hour_ts, 'forecast', avg(temp_celsius), avg(wind_speed_m_s)
      FROM n ANTI JOIN o USING (city_name, hour_ts) GROUP BY ALL),
s AS (SELECT *, lead(hour_ts) OVER w AS h2, lead(temp_celsius) OVER w AS t2, lead(wind_speed_m_s) OVER w AS w2
      FROM k WINDOW w AS (PARTITION BY city_name ORDER BY hour_ts))
SELECT city_name, hour_ts, source, temp_celsius, wind_speed_m_s FROM k
UNION ALL
SELECT city_name, h, 'interpolated', temp_celsius + (t2 - temp_celsius) * (epoch(h) - epoch(hour_ts)) / (epoch(h2) - epoch(hour_ts)),
       wind_speed_m_s + (w2 - wind_speed_m_s) * (epoch(h) - epoch(hour_ts)) / (epoch(h2) - epoch(hour_ts))
FROM (SELECT *, unnest(generate_series(hour_ts + INTERVAL 1 HOUR, h2 - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h
      FROM s WHERE h2 > hour_ts + INTERVAL 1 HOUR AND h2 <= hour_ts + INTERVAL {MAX_GAP + 1} HOUR)
"""
