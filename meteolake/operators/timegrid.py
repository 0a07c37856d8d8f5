"""Request date ranges, hourly grids and the nearest-time (as-of) join.

The nearest join never pairs every grid hour with every item. Each item instead owns
the stretch of time that lies closer to it than to its neighbours, and the grid hours
inside that stretch are generated directly. The cost is one sort of the items per city
plus the output rows, and each window partition holds one response's items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.times import (
    SECONDS_PER_HOUR,
    ceil_div,
    date_end_utc,
    date_start_utc,
    floor_div,
    hour_from_number,
    hour_number,
    parse_day_first_date,
)


def date_range_bounds(requests: DataFrame) -> DataFrame:
    """Forecast requests' day-first dates as a closed UTC range, with a validity flag.

    ``start_ts`` is the start date at 00:00:00 and ``end_ts`` the end date at 23:59:59.
    Invalid dates or a start after the end give ``valid`` false and null bounds.
    """
    fc = requests.filter(F.col("endpoint") == "forecast")
    start_d = parse_day_first_date(F.col("start_date"))
    end_d = parse_day_first_date(F.col("end_date"))
    valid = F.coalesce(start_d <= end_d, F.lit(False))
    return fc.select(
        "request_id",
        F.when(valid, date_start_utc(start_d)).alias("start_ts"),
        F.when(valid, date_end_utc(end_d)).alias("end_ts"),
        valid.alias("valid"))


def hour_range(bounds: DataFrame) -> DataFrame:
    """Valid ranges as first and last hour numbers since the epoch."""
    return (bounds.filter("valid")
            .select("request_id",
                    hour_number("start_ts").alias("first_hour"),
                    hour_number("end_ts").alias("last_hour")))


def hour_spine(bounds: DataFrame) -> DataFrame:
    """Every whole hour of each valid range, both ends included: 24 per day."""
    hours = hour_range(bounds)
    return (hours.select("request_id", F.explode(F.sequence("first_hour", "last_hour")).alias("_k"))
            .select("request_id", hour_from_number(F.col("_k")).alias("hour_ts")))


def city_hour_grid(bounds: DataFrame, cities: DataFrame) -> DataFrame:
    """Every grid hour of a request paired with every city that survived fetching.

    The pairs are generated per city from the request's hour range, so the plan has an
    equi-join on request_id and a generator, never a cartesian product.
    """
    hours = hour_range(bounds)
    pairs = cities.select("request_id", "city_name").join(hours, "request_id")
    return (pairs.select("request_id", "city_name",
                         F.explode(F.sequence("first_hour", "last_hour")).alias("_k"))
            .select("request_id", "city_name", hour_from_number(F.col("_k")).alias("hour_ts")))


def _lower_bound(prev_dt: Column, dt: Column, prev_pos: Column, pos: Column) -> Column:
    """First second an item owns after its predecessor.

    The midpoint goes to the item with the lower list position: it is included when this
    item's position is lower than the predecessor's.
    """
    tie_mine = F.when(pos < prev_pos, F.lit(1)).otherwise(F.lit(2))
    return floor_div(prev_dt + dt + tie_mine, 2)


def _upper_bound(dt: Column, next_dt: Column, pos: Column, next_pos: Column) -> Column:
    """Last second an item owns before its successor (midpoint tie rule as above)."""
    tie_mine = F.when(pos < next_pos, F.lit(0)).otherwise(F.lit(1))
    return floor_div(dt + next_dt - tie_mine, 2)


def nearest_item_hours(items: DataFrame, ranges: DataFrame, keys: list[str],
                       time_col: str = "dt", pos_col: str = "item_pos") -> DataFrame:
    """As-of join, direction nearest: for each key and grid hour, the nearest item.

    ``items`` has ``keys``, an epoch-seconds ``time_col`` and a list position
    ``pos_col``; ``ranges`` has ``keys`` (or a prefix of them) with ``first_hour`` and
    ``last_hour`` numbers. Each grid hour gets exactly one item: the least absolute
    distance, ties to the lowest position, no tolerance, so hours outside the items'
    span get the first or last item. Output: the item columns plus ``hour_ts`` and
    ``distance_seconds``.
    """
    by_key = Window.partitionBy(*keys).orderBy(F.col(time_col), F.col(pos_col))
    # Of items sharing a time only the first listed can ever be nearest.
    firsts = (items.withColumn("_prev_t", F.lag(time_col).over(by_key))
              .filter(F.col("_prev_t").isNull() | (F.col("_prev_t") != F.col(time_col)))
              .drop("_prev_t"))
    t, p = F.col(time_col), F.col(pos_col)
    neighbours = firsts.select(
        "*",
        F.lag(time_col).over(by_key).alias("_prev_t"),
        F.lag(pos_col).over(by_key).alias("_prev_p"),
        F.lead(time_col).over(by_key).alias("_next_t"),
        F.lead(pos_col).over(by_key).alias("_next_p"))
    lo = _lower_bound(F.col("_prev_t"), t, F.col("_prev_p"), p)
    hi = _upper_bound(t, F.col("_next_t"), p, F.col("_next_p"))
    range_keys = [k for k in keys if k in ranges.columns]
    spans = (neighbours.join(ranges, range_keys)
             .withColumn("_k_lo", F.greatest(ceil_div(lo, SECONDS_PER_HOUR), F.col("first_hour")))
             .withColumn("_k_hi", F.least(floor_div(hi, SECONDS_PER_HOUR), F.col("last_hour")))
             .filter(F.col("_k_lo") <= F.col("_k_hi")))
    out = spans.withColumn("_k", F.explode(F.sequence("_k_lo", "_k_hi")))
    drop = ["_prev_t", "_prev_p", "_next_t", "_next_p", "_k_lo", "_k_hi", "_k",
            "first_hour", "last_hour"]
    return (out.withColumn("hour_ts", hour_from_number(F.col("_k")))
            .withColumn("distance_seconds",
                        F.abs(F.col(time_col) - F.col("_k") * F.lit(SECONDS_PER_HOUR)))
            .drop(*drop))


# Reference SQL (DuckDB, session zone UTC, tables as views) stating what the grid
# queries return; the test suite compares the DataFrame results with it.

DATE_RANGE_BOUNDS_SQL = r"""
WITH r AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(start_date, '\d{1,2}-\d{1,2}-\d{4}')
              THEN try_strptime(start_date, '%d-%m-%Y') END AS s,
         CASE WHEN regexp_full_match(end_date, '\d{1,2}-\d{1,2}-\d{4}')
              THEN try_strptime(end_date, '%d-%m-%Y') END AS e
  FROM ingest_requests WHERE endpoint = 'forecast')
SELECT request_id,
       CASE WHEN s <= e THEN CAST(s AS TIMESTAMPTZ) END AS start_ts,
       CASE WHEN s <= e THEN CAST(e AS TIMESTAMPTZ) + INTERVAL 86399 SECOND END AS end_ts,
       coalesce(s <= e, false) AS valid
FROM r
"""

HOUR_SPINE_SQL = f"""
SELECT request_id, unnest(generate_series(start_ts, end_ts, INTERVAL 1 HOUR)) AS hour_ts
FROM ({DATE_RANGE_BOUNDS_SQL}) WHERE valid
"""
