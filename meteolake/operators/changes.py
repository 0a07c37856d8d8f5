"""What each Bronze file write changed, city by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators import silver as silver_ops
from meteolake.operators.history import fingerprint
from meteolake.schemas import SILVER_COLUMNS

FILE = ["file_path", "file_written_at"]


def change_feed(bronze: DataFrame) -> DataFrame:
    """Per file and city, whether the file added, changed or removed the city's valid rows.

    A file replaces the path's previous one whole, so a file without valid rows removes every city.
    A city's rows in a file are reduced to a count and checksums before versions are compared. All
    steps work within a path, so rows are shuffled once, by path. One sort by city and time serves all
    windows but the last, and none holds a whole path.
    """
    known = bronze.dropna(subset=FILE)
    valid = silver_ops.quality_filter(silver_ops.flatten(known, keep=FILE)).select(
        *FILE, "city_name", fingerprint(SILVER_COLUMNS).alias("row"))
    # Valid rows have a city; one row without a city stands for the file itself.
    rows = valid.unionByName(known.select(*FILE).distinct(), allowMissingColumns=True).repartition("file_path")
    of_version = Window.partitionBy("file_path", "city_name", "file_written_at")
    rows = rows.select("*", F.lag("row").over(of_version.orderBy("row")).alias("last"))
    # Of equal rows, which follow one another, the first counts.
    counted = F.when(F.col("last").isNull() | (F.col("row") != F.col("last")), F.col("row"))
    state = F.struct(F.count(counted).over(of_version).alias("n"), F.bit_xor(counted["a"]).over(of_version).alias("a"),
                     F.bit_xor(counted["b"]).over(of_version).alias("b"))
    content = rows.select(*FILE, "city_name", "last", state.alias("state")).where("last is null")
    of_city, of_file = Window.partitionBy("file_path", "city_name").orderBy("file_written_at"), Window.partitionBy(*FILE)
    versions = content.select(
        *FILE, "city_name", F.lag("file_written_at").over(of_city).alias("before"),
        F.lead("file_written_at").over(of_city).alias("after"), (F.lag("state").over(of_city) == F.col("state")).alias("same"))
    is_file = F.col("city_name").isNull()
    versions = versions.select(
        "*", F.max(F.when(is_file, F.col("before"))).over(of_file).alias("previous"),
        F.max(F.when(is_file, F.col("after"))).over(of_file).alias("next")).where(~is_file)
    was_there = F.coalesce(F.col("before") == F.col("previous"), F.lit(False))
    stays = F.coalesce(F.col("after") == F.col("next"), F.lit(False))
    written = F.struct(
        "file_written_at", F.when(~was_there, "added").when(~F.col("same"), "changed").alias("change"),
        F.col("previous").alias("replaced_written_at"))
    gone = F.struct(
        F.col("next").alias("file_written_at"), F.when(F.col("next").isNotNull() & ~stays, "removed").alias("change"),
        F.col("file_written_at").alias("replaced_written_at"))
    return versions.select("file_path", "city_name", F.inline(F.array(written, gone))).where("change is not null").select(
        *FILE, "city_name", "change", "replaced_written_at")


# Reference SQL (DuckDB, session zone UTC, tables as views).

CHANGE_FEED_SQL = f"""
WITH f AS (SELECT file_path, file_written_at,
                  lag(file_written_at) OVER (PARTITION BY file_path ORDER BY file_written_at) AS previous
           FROM (SELECT DISTINCT file_path, file_written_at FROM bronze_records)),
c AS (SELECT file_path, file_written_at, city_name,
             list_sort(list(DISTINCT row({", ".join(SILVER_COLUMNS)})::VARCHAR)) AS content
      FROM (SELECT file_path, file_written_at, {silver_ops.FLAT_COLUMNS_SQL} FROM bronze_records)
      WHERE {silver_ops.VALID_SQL} GROUP BY ALL),
new AS (SELECT f.*, c.city_name, c.content FROM f JOIN c USING (file_path, file_written_at)),
old AS (SELECT f.*, c.city_name, c.content FROM f JOIN c ON c.file_path = f.file_path AND c.file_written_at = f.previous)
SELECT file_path, file_written_at, city_name,
       CASE WHEN old.content IS NULL THEN 'added' WHEN new.content IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(new.previous, old.previous) AS replaced_written_at
FROM new FULL JOIN old USING (file_path, file_written_at, city_name)
WHERE new.content IS DISTINCT FROM old.content
"""
