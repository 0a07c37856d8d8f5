"""Analysis jobs over a lake folder: inspections, climate analytics, forecast quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import climate, gold, inspect, verification
from meteolake.operators.silver import primary_condition
from meteolake.session import ensure_utc
from meteolake.sources.tables import read_table


def _t(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, lake_dir, name)


# Bronze inspections -----------------------------------------------------------------

def bronze_current_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per Bronze file path, the latest written file, its records and its versions."""
    return inspect.current_files(_t(spark, lake_dir, "bronze_records"))


def late_bronze_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze files written more than a day after the grid hour they hold."""
    return inspect.late_files(_t(spark, lake_dir, "bronze_records"))


def bronze_null_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per day of writing and Silver column, how often Bronze leaves the value null."""
    return inspect.null_profile(_t(spark, lake_dir, "bronze_records"))


def iso_to_timestamp(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each distinct Bronze grid-hour text and the instant it denotes."""
    return inspect.ingestion_instants(_t(spark, lake_dir, "bronze_records"))


def bronze_partition_path(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each Bronze grid hour and the path of its hourly file."""
    from meteolake.functions.times import bronze_partition_path as path_of
    hours = inspect.grid_hours(_t(spark, lake_dir, "bronze_records"))
    return hours.select("hour_ts", path_of(F.col("hour_ts")).alias("path"))


def silver_partition_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each Bronze grid hour and its zero-padded Silver partition strings."""
    return inspect.partition_strings(_t(spark, lake_dir, "bronze_records"))


def primary_condition_of_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Main condition, description and list length of each record's weather list."""
    bronze = _t(spark, lake_dir, "bronze_records")
    main, description = primary_condition("payload.weather")
    weather = F.col("payload.weather")
    return bronze.select("file_path", main.alias("weather_main"),
                         description.alias("weather_description"),
                         F.when(weather.isNotNull(), F.size(weather)).cast("int")
                         .alias("conditions"))


def bronze_to_json(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every Bronze record serialised as one JSON document."""
    from meteolake.operators.bronze import records_to_json
    return records_to_json(_t(spark, lake_dir, "bronze_records"))


def approx_distinct_cities_daily(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate number of distinct cities with Bronze records per grid day."""
    return inspect.distinct_cities_per_day(_t(spark, lake_dir, "bronze_records"))


# Silver inspections -----------------------------------------------------------------

def silver_partition_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per Silver partition: rows, distinct rows, keys and repeated rows."""
    return inspect.silver_partition_stats(_t(spark, lake_dir, "silver_forecasts"))


def unmapped_countries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Country codes in Silver that the region table does not know."""
    return inspect.unmapped_countries(_t(spark, lake_dir, "silver_forecasts"),
                                      _t(spark, lake_dir, "country_regions"))


def city_name_variants(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Provider cities requested under more than one spelling."""
    return inspect.city_name_variants(_t(spark, lake_dir, "silver_forecasts"))


def name_collisions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """City names that denote more than one provider city."""
    return inspect.name_collisions(_t(spark, lake_dir, "silver_forecasts"))


# Climate ----------------------------------------------------------------------------

def rolling_temperature_7d(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Seven-day rolling mean of each city's daily mean temperature."""
    daily = gold.daily_temperature(_t(spark, lake_dir, "silver_forecasts"))
    return climate.rolling_daily_mean(daily)


def cold_spell_streaks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Runs of three or more consecutive days with the daily maximum below freezing."""
    daily = gold.daily_temperature(_t(spark, lake_dir, "silver_forecasts"))
    return climate.cold_spells(daily)


def condition_frequency(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per city and day, the dominant forecast condition and the number of conditions."""
    return climate.condition_frequency(_t(spark, lake_dir, "silver_forecasts"))


def city_hour_completeness(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per city and day in Silver, the UTC hours that have no row."""
    return climate.hour_completeness(_t(spark, lake_dir, "silver_forecasts"))


def diurnal_profile_local(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Mean forecast temperature per city by hour of the local day."""
    return climate.local_hour_profile(_t(spark, lake_dir, "silver_forecasts"))


def temperature_anomalies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver rows three or more standard deviations from their city's mean."""
    return climate.temperature_anomalies(_t(spark, lake_dir, "silver_forecasts"))


def top_windiest_hours(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten city-hours with the strongest forecast wind."""
    return climate.top_windiest(_t(spark, lake_dir, "silver_forecasts"))


def approx_temperature_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate temperature percentiles per region and day."""
    return climate.temperature_quantiles(_t(spark, lake_dir, "silver_forecasts"),
                                         _t(spark, lake_dir, "country_regions"))


# Forecast quality -------------------------------------------------------------------

def forecast_horizon_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per city, grid hours whose matched forecast lies more than 90 minutes away."""
    return verification.horizon_gaps(_t(spark, lake_dir, "bronze_records"))


def forecast_revision_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How successive runs revised the forecast for one city and grid hour."""
    return verification.revision_drift(_t(spark, lake_dir, "bronze_records"))


def forecast_verification(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Forecast error against observed weather per city and lead in days."""
    return verification.verification(_t(spark, lake_dir, "bronze_records"),
                                     _t(spark, lake_dir, "current_responses"))


def forecast_bias_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per city, a least-squares correction from forecast to observed temperature."""
    return verification.bias_model(_t(spark, lake_dir, "bronze_records"),
                                   _t(spark, lake_dir, "current_responses"))


def rain_probability_calibration(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Forecast rain probability against how often rain was then observed."""
    return verification.rain_calibration(_t(spark, lake_dir, "bronze_records"),
                                         _t(spark, lake_dir, "current_responses"))


# Models -----------------------------------------------------------------------------

def city_climate_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cities grouped into climate clusters by k-means over their daily profiles."""
    from meteolake.operators.models import climate_clusters
    return climate_clusters(_t(spark, lake_dir, "silver_forecasts"))


def next_day_temperature_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Tomorrow's observed temperature predicted from today's observation and forecast."""
    from meteolake.operators.models import next_day_temperature
    return next_day_temperature(_t(spark, lake_dir, "bronze_records"),
                                _t(spark, lake_dir, "current_responses"))
