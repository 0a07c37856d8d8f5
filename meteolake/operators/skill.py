"""Forecast skill by region and lead time, and the hours that observations did not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import json as J
from meteolake.functions.times import SECONDS_PER_HOUR, floor_div, utc_date, utc_hour_of_day
from meteolake.operators import responses, verification


def skill_by_lead_hour(bronze: DataFrame, current: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region and whole hours of lead: pairs, bias, mean absolute error and root mean square error.

    The region is that of the country in the observation's own body; observations without a known
    country form a group of their own.
    """
    pairs = verification.forecast_observation_pairs(bronze, current)
    countries = (J.with_parsed(current.select("response_id", "body"), "body", "_v")
                 .select("response_id", J.field("_v", "$.sys.country", "string").alias("country")))
    placed = (pairs.select("response_id", (F.col("temp_celsius") - F.col("observed_temp")).alias("error"),
                           floor_div(F.unix_micros("observed_at") - F.unix_micros("file_written_at"),
                                     SECONDS_PER_HOUR * 1_000_000).alias("lead_hours"))
              .join(countries, "response_id").join(regions.select("country", "region"), "country", "left"))
    return placed.groupBy("region", "lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def correction_backtest(bronze: DataFrame, current: DataFrame, min_pairs: int = verification.MIN_FIT_PAIRS) -> DataFrame:
    """Per day, forecast error as it was and after correcting it by each city's earlier errors.

    A city's correction for a day is the least-squares line through all its pairs observed on earlier
    days, if these are at least ``min_pairs`` and not all at one forecast temperature. Pairs are reduced
    to centred sums per city and day first; these give both the lines and the corrected errors.
    """
    pairs = verification.forecast_observation_pairs(bronze, current)
    x, y = F.col("temp_celsius"), F.col("observed_temp")
    days = (pairs.groupBy("city_name", utc_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.min(x).alias("low"), F.max(x).alias("high"),
        F.regr_sxx(y, x).alias("xx"), F.regr_syy(y, x).alias("yy"), F.regr_sxy(y, x).alias("xy"),
        F.sum((x - y) * (x - y)).alias("raw")))
    in_order = Window.partitionBy("city_name").orderBy("day")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # Sums are taken about the city's first day, which keeps them small and exact.
    days = (days.withColumn("x0", F.first("x").over(in_order)).withColumn("y0", F.first("y").over(in_order))
            .withColumn("dx", F.col("x") - F.col("x0")).withColumn("dy", F.col("y") - F.col("y0")))
    n, dx, dy = F.col("n"), F.col("dx"), F.col("dy")
    past = days.select(
        "*", F.sum(n).over(earlier).alias("pn"), F.min("low").over(earlier).alias("plow"), F.max("high").over(earlier).alias("phigh"),
        F.sum(n * dx).over(earlier).alias("px"), F.sum(n * dy).over(earlier).alias("py"),
        F.sum(F.col("xx") + n * dx * dx).over(earlier).alias("pxx"), F.sum(F.col("xy") + n * dx * dy).over(earlier).alias("pxy"))
    slope = (F.expr("(pxy - px * py / pn) / (pxx - px * px / pn)")).alias("slope")
    scored = past.where((F.col("pn") >= min_pairs) & (F.col("plow") < F.col("phigh"))).select("*", slope)
    off = F.expr("dy - py / pn - slope * (dx - px / pn)")
    corrected = F.expr("yy - 2 * slope * xy + slope * slope * xx") + n * off * off
    return scored.groupBy("day").agg(
        F.sum(n).alias("pairs"), F.count(F.lit(1)).alias("cities"), F.sqrt(F.sum("raw") / F.sum(n)).alias("rmse_raw"),
        F.sqrt(F.greatest(F.sum(corrected), F.lit(0.0)) / F.sum(n)).alias("rmse_corrected"))


def observation_gaps(current: DataFrame) -> DataFrame:
    """Per city and day between its first and last fetch, the UTC hours without an observation."""
    fetched = utc_date("fetched_at")
    days = (current.groupBy("city_name").agg(F.min(fetched).alias("first"), F.max(fetched).alias("last"))
            .select("city_name", F.explode(F.sequence("first", "last")).alias("day")))
    covered = (responses.current_observations(current)
               .groupBy("city_name", utc_date("observed_at").alias("day"))
               .agg(F.collect_set(utc_hour_of_day("observed_at")).alias("hours")))
    hours = F.coalesce("hours", F.array().cast("array<int>"))
    return days.join(covered, ["city_name", "day"], "left").select(
        "city_name", "day", F.size(hours).alias("hours_covered"),
        F.array_except(F.sequence(F.lit(0), F.lit(23)), hours).alias("missing_hours"))


# Reference SQL (DuckDB, session zone UTC, tables as views).

SKILL_BY_LEAD_HOUR_SQL = f"""
WITH p AS (
  SELECT f.temp_celsius - o.observed_temp AS e,
         floor((epoch_us(o.observed_at) - epoch_us(f.file_written_at)) / 3600000000.0)::BIGINT AS lead_hours,
         json_extract_string(c.body, '$.sys.country') AS country
  FROM ({verification.FORECAST_ROWS_SQL}) f JOIN ({verification.OBSERVATIONS_SQL}) o
    ON f.city_name = o.city_name AND f.ingestion_timestamp = date_trunc('hour', o.observed_at)
  JOIN current_responses c ON c.response_id = o.response_id
  WHERE f.file_written_at <= o.observed_at)
SELECT region, lead_hours, count(*) AS pairs, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM p LEFT JOIN country_regions USING (country) GROUP BY region, lead_hours
"""

CORRECTION_BACKTEST_SQL = f"""
WITH p AS (
  SELECT f.city_name, timezone('UTC', o.observed_at)::DATE AS day, f.temp_celsius AS x, o.observed_temp AS y
  FROM ({verification.FORECAST_ROWS_SQL}) f JOIN ({verification.OBSERVATIONS_SQL}) o
    ON f.city_name = o.city_name AND f.ingestion_timestamp = date_trunc('hour', o.observed_at)
  WHERE f.file_written_at <= o.observed_at),
c AS (SELECT d.city_name, d.day, regr_slope(p.y, p.x) AS slope, regr_intercept(p.y, p.x) AS intercept
      FROM (SELECT DISTINCT city_name, day FROM p) d JOIN p ON p.city_name = d.city_name AND p.day < d.day
      GROUP BY ALL HAVING count(*) >= {verification.MIN_FIT_PAIRS} AND min(p.x) < max(p.x))
SELECT day, count(*) AS pairs, count(DISTINCT city_name) AS cities, sqrt(avg((x - y) * (x - y))) AS rmse_raw,
       sqrt(avg((intercept + slope * x - y) ** 2)) AS rmse_corrected
FROM p JOIN c USING (city_name, day) GROUP BY day
"""

OBSERVATION_GAPS_SQL = f"""
WITH d AS (SELECT city_name, unnest(generate_series(min(timezone('UTC', fetched_at)::DATE),
                                                    max(timezone('UTC', fetched_at)::DATE), INTERVAL 1 DAY))::DATE AS day
           FROM current_responses GROUP BY city_name),
o AS (SELECT city_name, timezone('UTC', observed_at)::DATE AS day,
             list(DISTINCT hour(timezone('UTC', observed_at))::INT) AS hours
      FROM ({responses.OBSERVATIONS_SQL}) GROUP BY ALL)
SELECT city_name, day, coalesce(len(hours), 0)::INT AS hours_covered,
       list_filter(range(24), lambda h: NOT coalesce(list_contains(hours, h), false))::INT[] AS missing_hours
FROM d LEFT JOIN o USING (city_name, day)
"""
