"""Gold jobs over a lake folder: daily statistics, rankings and regional summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import gold
from meteolake.session import ensure_utc
from meteolake.sources.tables import read_table


def _silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, lake_dir, "silver_forecasts")


def gold_daily_temperature(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily minimum, maximum and mean forecast temperature per city."""
    return gold.daily_temperature(_silver(spark, lake_dir))


def gold_city_ranking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per day, the five warmest and five coldest cities by daily mean temperature."""
    return gold.city_ranking(gold.daily_temperature(_silver(spark, lake_dir)))


def gold_wind_cloud(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per city and day, wind and cloud statistics and their gap to the day's mean."""
    return gold.wind_cloud(_silver(spark, lake_dir))


def gold_precipitation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per city and day, rain probability statistics and wet hours at threshold 0.5."""
    return gold.precipitation(_silver(spark, lake_dir))


def gold_regional_climate(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Climate summary by region and country with subtotals and a grand total."""
    silver = _silver(spark, lake_dir)
    return gold.regional_climate(silver, read_table(spark, lake_dir, "country_regions"))
