"""Tables compared over time: Silver against Bronze, and each city's attributes.

Rows are reduced to fingerprints or to one state per write before anything is grouped, so that
neither repeated rows nor a city with a large share of the records makes a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.operators import silver as silver_ops
from meteolake.schemas import SILVER_COLUMNS, SILVER_KEY


def fingerprint(columns: list[str | Column]) -> Column:
    """128 bits that tell rows apart; null counts as a value of its own.

    Spark's hashes skip nulls, so which columns are null goes into the hash as well.
    """
    columns = [F.col(c) if isinstance(c, str) else c for c in columns]
    nulls = F.array(*[c.isNull() for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(*reversed(columns), nulls).alias("b"))


def leaves(schema: T.StructType, within: Column | None = None) -> list[Column]:
    """Every value of a nested row as a column of its own; lists as JSON text."""
    found = []
    for field in schema:
        value = F.col(field.name) if within is None else within[field.name]
        if isinstance(field.dataType, T.StructType):
            found += [F.when(value.isNotNull(), True), *leaves(field.dataType, value)]
        else:
            found.append(F.to_json(value) if isinstance(field.dataType, T.ArrayType) else value)
    return found


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per grid hour, how many cities of Silver are current, outdated, missing or orphaned.

    A city is current when one of its Silver rows equals a valid Bronze row of the latest write in
    all 29 columns; missing without a Silver row, orphaned without a valid Bronze row. Both tables
    go through one pass: equal rows of both sides meet by their fingerprint.
    """
    kept = silver_ops.quality_filter(silver_ops.flatten(bronze, keep=["file_written_at"]))
    row = fingerprint(SILVER_COLUMNS).alias("row")
    sides = (kept.select(*SILVER_KEY, row, "file_written_at", F.lit(False).alias("silver"))
             .unionByName(silver.select(*SILVER_KEY, row, F.lit(None).cast("timestamp").alias("file_written_at"),
                                        F.lit(True).alias("silver"))))
    rows = sides.groupBy(*SILVER_KEY, "row").agg(F.max("file_written_at").alias("written"),
                                                 F.bool_or("silver").alias("silver"))
    cities = rows.groupBy(*SILVER_KEY).agg(
        F.max("written").alias("latest"), F.bool_or("silver").alias("silver"),
        F.max(F.when(F.col("silver"), F.col("written"))).alias("matched"))
    current = F.coalesce(F.col("matched") == F.col("latest"), F.lit(False))
    both = F.col("silver") & F.col("latest").isNotNull()
    return cities.groupBy("ingestion_timestamp").agg(
        F.count_if(current).alias("current"), F.count_if(both & ~current).alias("outdated"),
        F.count_if(~F.col("silver")).alias("missing"), F.count_if(F.col("latest").isNull()).alias("orphaned"))


CITY_STATE = {"name": "city.name", "country": "city.country", "latitude": "city.coord.lat",
              "longitude": "city.coord.lon", "population": "city.population",
              "timezone_offset_seconds": "city.timezone"}


def city_history(bronze: DataFrame) -> DataFrame:
    """Each provider city's attributes with the time span in which Bronze reported them.

    Of several states in one write the first counts, by the attributes in order, nulls first. A state
    holds from its first write up to the next different one; the latest has no ``valid_to``. Records are
    reduced to one state per city and write first, so a window holds one row for each write of a city.
    """
    state = F.struct(*[F.col(path).alias(name) for name, path in CITY_STATE.items()])
    writes = (bronze.where("city.id is not null")
              .groupBy(F.col("city.id").alias("city_id"), F.col("file_written_at").alias("valid_from"))
              .agg(F.min(state).alias("state")))
    in_order = Window.partitionBy("city_id").orderBy("valid_from")
    changes = (writes.withColumn("_before", F.lag("state").over(in_order))
               .where(~F.col("state").eqNullSafe(F.col("_before"))))
    return changes.select("city_id", "state.*", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


# Reference SQL (DuckDB, session zone UTC, tables as views).

_ROW = ", ".join(SILVER_COLUMNS)

RECONCILE_SQL = f"""
WITH b AS (SELECT * FROM (SELECT {silver_ops.FLAT_COLUMNS_SQL}, file_written_at FROM bronze_records)
           WHERE {silver_ops.VALID_SQL}),
latest AS (SELECT * FROM b QUALIFY file_written_at = max(file_written_at) OVER (PARTITION BY city_name, ingestion_timestamp)),
same AS (SELECT DISTINCT city_name, ingestion_timestamp
         FROM (SELECT {_ROW} FROM latest INTERSECT SELECT {_ROW} FROM silver_forecasts)),
k AS (SELECT city_name, ingestion_timestamp, bool_or(bronze) AS bronze, bool_or(NOT bronze) AS silver
      FROM (SELECT city_name, ingestion_timestamp, true AS bronze FROM b
            UNION ALL SELECT city_name, ingestion_timestamp, false FROM silver_forecasts) GROUP BY ALL),
c AS (SELECT k.*, s.city_name IS NOT NULL AS same
      FROM k LEFT JOIN same s ON k.city_name = s.city_name AND k.ingestion_timestamp IS NOT DISTINCT FROM s.ingestion_timestamp)
SELECT ingestion_timestamp, count(*) FILTER (same) AS current,
       count(*) FILTER (bronze AND silver AND NOT same) AS outdated,
       count(*) FILTER (NOT silver) AS missing, count(*) FILTER (NOT bronze) AS orphaned
FROM c GROUP BY ingestion_timestamp
"""

CITY_HISTORY_SQL = """
WITH s AS (SELECT city.id AS city_id, city.name AS name, city.country AS country, city.coord.lat AS latitude,
                  city.coord.lon AS longitude, city.population AS population,
                  city.timezone AS timezone_offset_seconds, file_written_at AS valid_from
           FROM bronze_records WHERE city.id IS NOT NULL),
w AS (SELECT * FROM s QUALIFY row_number() OVER (
        PARTITION BY city_id, valid_from
        ORDER BY name NULLS FIRST, country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
                 population NULLS FIRST, timezone_offset_seconds NULLS FIRST) = 1),
c AS (SELECT *, row(name, country, latitude, longitude, population, timezone_offset_seconds)::VARCHAR AS state FROM w),
n AS (SELECT * FROM c QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY city_id ORDER BY valid_from))
SELECT city_id, name, country, latitude, longitude, population, timezone_offset_seconds, valid_from,
       lead(valid_from) OVER (PARTITION BY city_id ORDER BY valid_from) AS valid_to
FROM n
"""
