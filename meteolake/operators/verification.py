"""Forecast quality: horizon gaps, revisions between runs, and checks against observations.

Forecast rows are valid flattened Bronze records with a grid hour, exact repeated
records once; unlike Silver they keep every run, with its ``file_written_at``, so the
lead time of each forecast is known. Observations are current-weather responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import SECONDS_PER_DAY, floor_div, iso_to_timestamp
from meteolake.operators import silver as silver_ops
from meteolake.operators.history import fingerprint, leaves
from meteolake.operators.responses import current_observations

GAP_SECONDS = 5400
MIN_FIT_PAIRS = 10
WET_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")
PROBABILITY_BINS = 10


def forecast_rows(bronze: DataFrame, columns: list[str], cluster_by: list[str] | None = None) -> DataFrame:
    """``columns`` of the valid flattened Bronze rows with a grid hour, one row per distinct raw record.

    Repeats are told by a fingerprint of the whole raw record, so only the columns asked for
    are shuffled with it. They are dealt out before repeats are removed, as nearly all rows differ: a
    task that looked for repeats in its split first would hold the whole split in memory. ``cluster_by``
    (some of the columns) deals by those values, so a following aggregation on the same columns needs
    no second shuffle.
    """
    raw = bronze.select("file_path", "file_written_at", "metadata", "city", "payload")
    flat = silver_ops.flatten(raw, keep=["file_path", "file_written_at", fingerprint(leaves(raw.schema)).alias("_raw")])
    valid = silver_ops.quality_filter(flat).filter(F.col("ingestion_timestamp").isNotNull())
    rows = valid.select(*columns, F.col("_raw.a").alias("_a"), F.col("_raw.b").alias("_b"))
    return rows.repartition(*(cluster_by or ["_a"])).dropDuplicates().drop("_a", "_b")


def horizon_gaps(bronze: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per city: grid hours whose matched item lies more than ``gap_seconds`` away."""
    rows = forecast_rows(bronze, ["city_name", "ingestion_timestamp", "forecast_timestamp"])
    distance = F.abs(F.unix_seconds("ingestion_timestamp") - F.unix_seconds("forecast_timestamp"))
    return (rows.withColumn("_d", distance)
            .groupBy("city_name")
            .agg(F.count_if(F.col("_d") > gap_seconds).alias("gap_rows"),
                 F.max(F.when(F.col("_d") > gap_seconds, F.col("_d"))).alias("max_gap_seconds"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.col("gap_rows") > 0))


def revision_drift(bronze: DataFrame) -> DataFrame:
    """Per city and grid hour forecast by two or more runs: how the forecast moved."""
    key = ["city_name", "ingestion_timestamp"]
    rows = forecast_rows(bronze, [*key, "file_written_at", "temp_celsius"], cluster_by=key)
    per_run = (rows.groupBy(*key, "file_written_at")
               .agg(F.min("temp_celsius").alias("_lo"), F.max("temp_celsius").alias("_hi"),
                    F.avg("temp_celsius").alias("_mean")))
    return (per_run.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("runs"),
                 (F.max("_hi") - F.min("_lo")).alias("temp_spread"),
                 F.max_by("_mean", "file_written_at").alias("latest_temp"),
                 F.min("file_written_at").alias("first_written"),
                 F.max("file_written_at").alias("last_written"))
            .filter(F.col("runs") >= 2))


def observations_for_verification(current: DataFrame) -> DataFrame:
    """Observations with a numeric time and temperature, by exact requested city name."""
    obs = current_observations(current).filter(F.col("temp_celsius").isNotNull())
    return obs.select("response_id", "city_name", "observed_at",
                      F.col("temp_celsius").alias("observed_temp"),
                      F.col("weather_main").alias("observed_main"))


def forecast_observation_pairs(bronze: DataFrame, current: DataFrame) -> DataFrame:
    """Each observation joined to every forecast of its city and hour written before it.

    An equi-join on (city_name, hour); the hot city is spread over its hours, and the
    join side sizes decide between broadcast and shuffle at run time. Bronze is cut down to
    the observed cities and hours before its repeated records are removed.
    """
    obs = observations_for_verification(current).withColumn(
        "ingestion_timestamp", F.date_trunc("hour", "observed_at"))
    observed = obs.select(F.col("city_name").alias("_city"), F.col("ingestion_timestamp").alias("_hour"))
    near = bronze.join(observed, (F.col("metadata.city_name") == F.col("_city"))
                       & (iso_to_timestamp("metadata.ingestion_timestamp") == F.col("_hour")), "left_semi")
    fc = forecast_rows(near, ["city_name", "ingestion_timestamp", "file_written_at",
                              "temp_celsius", "precipitation_probability"])
    pairs = fc.join(obs, ["city_name", "ingestion_timestamp"]) \
        .filter(F.col("file_written_at") <= F.col("observed_at"))
    lead_micros = F.unix_micros("observed_at") - F.unix_micros("file_written_at")
    lead_days = floor_div(lead_micros, SECONDS_PER_DAY * 1_000_000)
    return pairs.withColumn("lead_days", lead_days)


def verification(bronze: DataFrame, current: DataFrame) -> DataFrame:
    """Per city and lead in days: pairs, bias and mean absolute error of temperature."""
    pairs = forecast_observation_pairs(bronze, current)
    err = F.col("temp_celsius") - F.col("observed_temp")
    return (pairs.groupBy("city_name", "lead_days")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(err).alias("bias"),
                 F.avg(F.abs(err)).alias("mae")))


def bias_model(bronze: DataFrame, current: DataFrame,
               min_pairs: int = MIN_FIT_PAIRS) -> DataFrame:
    """Per city, least squares ``observed = intercept + slope * forecast`` with its RMSE.

    Uses Spark's regression aggregates, so each city's fit is one partial aggregate per
    partition. The residual sum of squares is ``Syy - Sxy^2 / Sxx`` over centred sums.
    """
    pairs = forecast_observation_pairs(bronze, current)
    x, y = F.col("temp_celsius"), F.col("observed_temp")
    fit = (pairs.groupBy("city_name")
           .agg(F.count(F.lit(1)).alias("pairs"),
                F.regr_intercept(y, x).alias("intercept"),
                F.regr_slope(y, x).alias("slope"),
                F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"),
                F.regr_sxy(y, x).alias("_sxy")))
    sse = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    return (fit.filter((F.col("pairs") >= min_pairs) & (F.col("_sxx") > 0))
            .select("city_name", "intercept", "slope", "pairs",
                    F.sqrt(sse / F.col("pairs")).alias("rmse")))


def rain_calibration(bronze: DataFrame, current: DataFrame) -> DataFrame:
    """Per tenth of forecast rain probability: pairs, mean probability, share observed wet."""
    pairs = forecast_observation_pairs(bronze, current) \
        .filter(F.col("precipitation_probability").isNotNull())
    p = F.col("precipitation_probability")
    bin_ = F.least(F.floor(p * PROBABILITY_BINS), F.lit(PROBABILITY_BINS - 1)).cast("int")
    wet = F.coalesce(F.col("observed_main").isin(*WET_CONDITIONS), F.lit(False))
    return (pairs.groupBy(bin_.alias("bin"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(p).alias("prob_mean"),
                 F.avg(wet.cast("double")).alias("wet_rate")))


# Reference SQL (DuckDB, session zone UTC, tables as views) stating what each
# forecast-quality query returns; the test suite compares the DataFrame results with it.

FORECAST_ROWS_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM bronze_records),
f AS (SELECT file_path, file_written_at, {silver_ops.FLAT_COLUMNS_SQL} FROM raw)
SELECT * FROM f WHERE {silver_ops.VALID_SQL} AND ingestion_timestamp IS NOT NULL
"""

HORIZON_GAPS_SQL = f"""
WITH r AS (SELECT city_name,
                  abs(epoch(ingestion_timestamp) - epoch(forecast_timestamp))::BIGINT AS g
           FROM ({FORECAST_ROWS_SQL}))
SELECT city_name, count(*) FILTER (WHERE g > 5400) AS gap_rows,
       max(g) FILTER (WHERE g > 5400) AS max_gap_seconds, count(*) AS rows
FROM r GROUP BY city_name HAVING count(*) FILTER (WHERE g > 5400) > 0
"""

REVISION_DRIFT_SQL = f"""
WITH r AS ({FORECAST_ROWS_SQL}),
g AS (SELECT city_name, ingestion_timestamp, count(DISTINCT file_written_at) AS runs,
             max(temp_celsius) - min(temp_celsius) AS temp_spread,
             min(file_written_at) AS first_written, max(file_written_at) AS last_written
      FROM r GROUP BY 1, 2 HAVING count(DISTINCT file_written_at) >= 2)
SELECT g.city_name, g.ingestion_timestamp, runs, temp_spread,
       (SELECT avg(temp_celsius) FROM r WHERE r.city_name = g.city_name
          AND r.ingestion_timestamp = g.ingestion_timestamp
          AND r.file_written_at = g.last_written) AS latest_temp,
       first_written, last_written
FROM g
"""

OBSERVATIONS_SQL = """
SELECT response_id, city_name, fetched_at,
       to_timestamp(CAST(json_extract(body, '$.dt') AS DOUBLE)::BIGINT) AS observed_at,
       CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS observed_temp,
       json_extract_string(body, '$.weather[0].main') AS observed_main
FROM current_responses
WHERE status IS NOT NULL AND status < 400 AND error IS NULL AND json_valid(body)
  AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(body, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
"""

PAIRS_SQL = f"""
SELECT f.city_name, f.temp_celsius, f.precipitation_probability, o.observed_temp,
       o.observed_main,
       floor((epoch_us(o.observed_at) - epoch_us(f.file_written_at)) / 86400000000.0)::BIGINT
         AS lead_days
FROM ({FORECAST_ROWS_SQL}) f JOIN ({OBSERVATIONS_SQL}) o
  ON f.city_name = o.city_name AND f.ingestion_timestamp = date_trunc('hour', o.observed_at)
WHERE f.file_written_at <= o.observed_at
"""

VERIFICATION_SQL = f"""
SELECT city_name, lead_days, count(*) AS pairs, avg(temp_celsius - observed_temp) AS bias,
       avg(abs(temp_celsius - observed_temp)) AS mae
FROM ({PAIRS_SQL}) GROUP BY 1, 2
"""

BIAS_MODEL_SQL = f"""
SELECT city_name, regr_intercept(observed_temp, temp_celsius) AS intercept,
       regr_slope(observed_temp, temp_celsius) AS slope, count(*) AS pairs,
       sqrt(greatest(regr_syy(observed_temp, temp_celsius)
            - regr_sxy(observed_temp, temp_celsius) * regr_sxy(observed_temp, temp_celsius)
              / regr_sxx(observed_temp, temp_celsius), 0) / count(*)) AS rmse
FROM ({PAIRS_SQL}) GROUP BY city_name
HAVING count(*) >= 10 AND regr_sxx(observed_temp, temp_celsius) > 0
"""

RAIN_CALIBRATION_SQL = f"""
SELECT CAST(least(floor(precipitation_probability * 10), 9) AS INTEGER) AS bin,
       count(*) AS pairs, avg(precipitation_probability) AS prob_mean,
       avg(CASE WHEN coalesce(observed_main IN ('Rain', 'Drizzle', 'Thunderstorm'), false)
                THEN 1.0 ELSE 0.0 END) AS wet_rate
FROM ({PAIRS_SQL}) WHERE precipitation_probability IS NOT NULL GROUP BY 1
"""
