"""City lists: raw lines to the ordered names a run fetches, and per-file summaries.

A line is cleaned by stripping leading and trailing Unicode white space; blank lines
and lines starting with ``#`` are skipped. Inner spaces, a later ``#``, case and accents
are kept, and repeated names stay repeated: a city's identity is the requested text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.text import clean_line, line_kind


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``cleaned`` and ``kind`` (blank, comment or name) to raw list lines."""
    cleaned = lines.withColumn("cleaned", clean_line("line"))
    return cleaned.withColumn("kind", line_kind("cleaned"))


# Lines per block when numbering a list's usable lines; each block is numbered in one
# task, so no task ever holds more than this many lines of one list.
POSITION_BLOCK_LINES = 100_000


def clean_city_lists(lines: DataFrame, block_lines: int = POSITION_BLOCK_LINES) -> DataFrame:
    """Usable lines as ``(list_name, city_pos, city_name)``, ``city_pos`` from 0 in file order.

    Positions are a distributed row index: usable lines are counted per block of
    ``block_lines`` line numbers, a running sum over each list's blocks (a small table)
    gives every block its first position, and lines are numbered within their block.
    A list of any length is thus spread over many tasks.
    """
    usable = (classify_lines(lines).filter(F.col("kind") == "name")
              .withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)).cast("bigint")))
    per_block = usable.groupBy("list_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("list_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_block.select("list_name", "_block",
                               F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_block = Window.partitionBy("list_name", "_block").orderBy("line_no")
    numbered = usable.join(offsets, ["list_name", "_block"])
    return numbered.select(
        "list_name",
        (F.col("_offset") + F.row_number().over(in_block) - 1).cast("bigint").alias("city_pos"),
        F.col("cleaned").alias("city_name"))


def summarize_city_lists(lines: DataFrame) -> DataFrame:
    """Per list: lines, blank, comment and usable lines, and distinct usable names."""
    c = classify_lines(lines)
    return (c.groupBy("list_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("kind") == "blank").alias("blank_lines"),
                 F.count_if(F.col("kind") == "comment").alias("comment_lines"),
                 F.count_if(F.col("kind") == "name").alias("usable_lines"),
                 F.count_distinct(F.when(F.col("kind") == "name", F.col("cleaned")))
                 .alias("distinct_names")))


def read_city_list_files(spark, path: str, relative: bool = False) -> DataFrame:
    """Read city-list text files as ``(list_name, line_no, line)``, one row per line.

    Each file is read whole so that line numbers follow the file. Lines end with LF or CR; the
    CR of a CRLF stays in the line and is removed by cleaning. ``list_name`` is the file's address or, with ``relative``, its path below the folder
    ``path``, at any depth.
    """
    files = (spark.read.option("recursiveFileLookup", relative).text(path, wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("list_name")))
    if relative:
        folder = re.escape(path.rstrip("/").rsplit("/", 1)[-1])
        files = files.withColumn("list_name", F.url_decode(F.regexp_replace(
            F.regexp_extract("list_name", f"/{folder}/(.*)$", 1), r"\+", "%2B")))
    body = F.regexp_replace(F.col("value"), r"(\r?\n|\r)\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")) \
        .otherwise(F.split(body, "\n|\r(?!\n)"))
    return (files.select("list_name", F.posexplode(lines).alias("_i", "line"))
            .select("list_name", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line"))


def request_coverage(requests: DataFrame, names: DataFrame, survivors: DataFrame) -> DataFrame:
    """Per forecast request: list names, distinct names, kept cities and missing names."""
    fc = requests.filter(F.col("endpoint") == "forecast").select("request_id", "list_name")
    wanted = fc.join(names, "list_name", "left")
    missing = wanted.join(
        survivors.select("request_id", "city_name").withColumn("_kept", F.lit(True)),
        ["request_id", "city_name"], "left")
    per_request = (missing.groupBy("request_id")
                   .agg(F.count("city_name").alias("names"),
                        F.count_distinct("city_name").alias("distinct_names"),
                        F.array_sort(F.collect_set(
                            F.when(F.col("_kept").isNull(), F.col("city_name"))))
                        .alias("missing")))
    kept = survivors.groupBy("request_id").agg(F.count(F.lit(1)).alias("kept"))
    return (per_request.join(kept, "request_id", "left")
            .select("request_id", "names", "distinct_names",
                    F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"), "missing"))


# Reference SQL (DuckDB, tables as views) stating what the city-list queries return; the
# test suite compares the DataFrame results with it.

CLEANED_LINES_SQL = r"""
SELECT list_name, line_no,
       regexp_replace(line, '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$', '',
                      'g') AS cleaned
FROM city_list_lines
"""

SUMMARY_SQL = f"""
SELECT list_name, count(*) AS lines,
       count(*) FILTER (WHERE cleaned = '') AS blank_lines,
       count(*) FILTER (WHERE cleaned <> '' AND starts_with(cleaned, '#')) AS comment_lines,
       count(*) FILTER (WHERE cleaned <> '' AND NOT starts_with(cleaned, '#')) AS usable_lines,
       count(DISTINCT cleaned) FILTER (WHERE cleaned <> '' AND NOT starts_with(cleaned, '#'))
         AS distinct_names
FROM ({CLEANED_LINES_SQL}) GROUP BY list_name
"""

CLEAN_SQL = f"""
SELECT list_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY line_no) - 1)::BIGINT AS city_pos,
       cleaned AS city_name
FROM ({CLEANED_LINES_SQL}) WHERE cleaned <> '' AND NOT starts_with(cleaned, '#')
"""
