"""Read the lake's Parquet tables from a folder.

A lake folder holds one ``<name>.parquet`` per table: ``city_list_lines``,
``ingest_requests``, ``forecast_responses``, ``current_responses``, ``bronze_records``,
``silver_forecasts`` and ``country_regions``. Parquet carries its own schema, and reads
are lazy, so filters and column selections of later steps reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.session import join_path

TABLES = (
    "country_regions",
    "city_list_lines",
    "ingest_requests",
    "forecast_responses",
    "current_responses",
    "bronze_records",
    "silver_forecasts",
)


def table_path(lake_dir: str, name: str) -> str:
    return join_path(lake_dir, f"{name}.parquet")


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """One table of the lake folder."""
    return spark.read.parquet(table_path(lake_dir, name))
