"""Ingestion runs that write the same files: which of them has the last word.

Runs are ordered by ``requested_at``, then ``request_id``. A later run replaces a file of an
earlier one whole, so only the last run's records of each file need to be built and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import hour_from_number


def hours_written(runs: DataFrame) -> DataFrame:
    """``(request_id, requested_at, hour_ts)`` for every grid hour of runs that kept a city.

    ``runs`` has ``request_id, requested_at, first_hour, last_hour, cities``.
    """
    return (runs.where("cities > 0")
            .select("request_id", "requested_at", F.explode(F.sequence("first_hour", "last_hour")).alias("_k"))
            .select("request_id", "requested_at", hour_from_number(F.col("_k")).alias("hour_ts")))


def last_writers(writes: DataFrame, key: str) -> DataFrame:
    """Per ``key`` (an hour or a path) the run that writes it last, as ``key, request_id``."""
    return (writes.groupBy(key).agg(F.max(F.struct("requested_at", "request_id")).alias("_last"))
            .select(key, F.col("_last.request_id").alias("request_id")))
