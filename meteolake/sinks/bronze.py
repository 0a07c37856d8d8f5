"""Bronze in the splittable JSON Lines layout, Hive-partitioned by grid hour.

The hourly-array layout (one pretty file per hour, see ``sinks.files``) must be parsed
whole and cannot be pruned. This layout writes one record per line under
``year=/month=/day=/hour=`` folders, so readers split files across tasks and filters on
the hour prune folders. Dynamic partition overwrite replaces exactly the hours a run
writes, as the hourly-array layout does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.times import iso_to_timestamp, partition_columns
from meteolake.schemas import BRONZE_RECORD_SCHEMA, PARTITION_COLUMNS


def write_bronze_lines(records: DataFrame, root: str) -> None:
    """Write ``metadata``, ``city``, ``payload`` records partitioned by their grid hour."""
    hour = iso_to_timestamp(F.col("metadata.ingestion_timestamp"))
    out = (records.select("metadata", "city", "payload")
           .withColumns(partition_columns(hour))
           .hint("rebalance", *PARTITION_COLUMNS))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).json(root))


def read_bronze_lines(spark: SparkSession, root: str,
                      schema: T.StructType = BRONZE_RECORD_SCHEMA) -> DataFrame:
    """Read the JSON Lines layout with the declared schema; partition strings stay strings."""
    full = T.StructType(list(schema.fields)
                        + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS])
    return (spark.read.schema(full).option("ignoreMissingFiles", "true")
            .option("allowNonNumericNumbers", "false").json(root))
