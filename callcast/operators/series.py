"""Hourly call series: counts, key sets, time bounds, hour grids and gold tables.

Gold is one row per series key and hour. The counts are one partial-then-final
aggregate over silver; the key set, the time bounds and the filled grid are derived
from those counts. Callers store the counts first, so that silver is read once.

The grid never depends on the number of calls: it is series times hours. Hours
are generated from epoch-hour numbers (one day per row first, then the hours of
that day), so generation spreads over the partitions of the key set and is exact
in every session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import SECONDS_PER_HOUR, utc_midnight
from ..schemas import COUNT_COLUMN, HOUR_COLUMN, SERIES_KEYS


def hourly_counts(
    silver: DataFrame, keys: Sequence[str] = SERIES_KEYS, hour: str = HOUR_COLUMN
) -> DataFrame:
    """Rows per key and hour over all of ``silver``; a null hour is a group of its own."""
    return silver.groupBy(*keys, hour).agg(F.count(F.lit(1)).alias(COUNT_COLUMN))


def distinct_keys(table: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The distinct key combinations present in ``table``."""
    return table.select(*keys).distinct()


def time_bounds(table: DataFrame, hour: str = HOUR_COLUMN) -> DataFrame:
    """One row: the earliest and latest non-null hour over all rows."""
    return table.agg(F.min(hour).alias("min_hour"), F.max(hour).alias("max_hour"))


def _epoch_hour(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR)


def explode_hours(
    keys: DataFrame, first: Column, last: Column, hour: str = HOUR_COLUMN, spread: bool = True
) -> DataFrame:
    """Every hour from ``first`` to ``last`` (timestamps, both included) for each key row.

    ``first`` and ``last`` may be columns of ``keys`` or scalar subqueries. Days are
    exploded first and hours second, so no single row expands into the whole range
    at once. With ``spread`` the key-day rows are hash-partitioned before the hours
    are generated: the key set itself is tiny and would otherwise sit in one task,
    which would then produce the whole grid alone. Null bounds, or ``first`` after
    ``last``, give no rows.
    """
    lo = _epoch_hour(first)
    hi = _epoch_hour(last)
    key_cols = list(keys.columns)
    days = keys.select(
        *key_cols,
        lo.alias("_lo"),
        hi.alias("_hi"),
    ).where(F.col("_lo") <= F.col("_hi")).select(
        *key_cols,
        "_lo",
        "_hi",
        F.explode(F.sequence(F.floor(F.col("_lo") / 24), F.floor(F.col("_hi") / 24))).alias("_day"),
    )
    if spread:
        days = days.repartition(*key_cols, "_day")
    hours = days.select(
        *key_cols,
        F.explode(
            F.sequence(
                F.greatest(F.col("_day") * 24, F.col("_lo")),
                F.least(F.col("_day") * 24 + 23, F.col("_hi")),
            )
        ).alias("_h"),
    )
    return hours.select(*key_cols, F.timestamp_seconds(F.col("_h") * SECONDS_PER_HOUR).alias(hour))


def _bounds_columns(counts: DataFrame, hour: str) -> tuple[Column, Column]:
    """Global first and last hour of ``counts`` as scalar subqueries (no action, no join)."""
    first = counts.select(F.min(hour)).scalar()
    last = counts.select(F.max(hour)).scalar()
    return first, last


def hour_grid(
    keys: DataFrame, bounds_from: DataFrame, hour: str = HOUR_COLUMN
) -> DataFrame:
    """Every hour of ``bounds_from``'s global range for each row of ``keys``."""
    first, last = _bounds_columns(bounds_from, hour)
    return explode_hours(keys, first, last, hour)


def grid_observed(
    silver: DataFrame, keys: Sequence[str] = SERIES_KEYS, hour: str = HOUR_COLUMN
) -> DataFrame:
    """Each observed key combination times every hour of the global range."""
    counts = hourly_counts(silver, keys, hour)
    return hour_grid(distinct_keys(counts, keys), counts, hour)


def key_product(table: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every combination of the distinct values of each key column taken separately.

    The first key's distinct values are rows; each further key's distinct values
    are gathered into one array by a scalar subquery and exploded onto them. The
    arrays hold distinct labels of one column (districts, priorities), not rows.
    """
    keys = list(keys)
    out = table.select(keys[0]).distinct()
    for k in keys[1:]:
        values = table.select(k).distinct().select(F.collect_list(k)).scalar()
        out = out.select(*out.columns, F.explode(values).alias(k))
    return out


def grid_product(
    silver: DataFrame, keys: Sequence[str] = SERIES_KEYS, hour: str = HOUR_COLUMN
) -> DataFrame:
    """Every combination of key values, seen together or not, times every hour of the range."""
    counts = hourly_counts(silver, keys, hour)
    return hour_grid(key_product(counts, keys), counts, hour)


def before(df: DataFrame, as_of: str | Column, hour: str = HOUR_COLUMN) -> DataFrame:
    """Rows whose hour is before 00:00 UTC of ``as_of`` (a date); null hours drop."""
    cut = utc_midnight(F.lit(as_of) if isinstance(as_of, str) else as_of)
    return df.where(F.col(hour) < cut)


def closed_days(series: DataFrame, today: str | Column, hour: str = HOUR_COLUMN) -> DataFrame:
    """Drop the hours of ``today`` and later: only fully closed days remain."""
    return before(series, today, hour)


def gap_fill(
    key_rows: DataFrame,
    counts: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    hour: str = HOUR_COLUMN,
) -> DataFrame:
    """Counts of every hour of the global range for each row of ``key_rows``; hours without calls get 0.

    Each count also yields the empty hours up to its series' next one. A marker before the first
    hour does so for the hours before a series begins. So only counts and markers are
    shuffled, once, and no grid is built or joined.
    """
    keys = list(keys)
    first, last = (_epoch_hour(bound) for bound in _bounds_columns(counts, hour))
    zero = F.lit(0).cast("long")
    stored = counts.where(F.col(hour).isNotNull()).select(*keys, _epoch_hour(F.col(hour)).alias("_h"), COUNT_COLUMN)
    marked = stored.unionByName(key_rows.select(*keys, (first - 1).alias("_h"), zero.alias(COUNT_COLUMN)))
    following = F.lead("_h").over(Window.partitionBy(*keys).orderBy("_h"))
    gaps = marked.withColumns({"_next": F.coalesce(following, last + 1), "_first": first}).select(
        *keys, "_h", "_first", COUNT_COLUMN, F.explode(F.sequence(F.col("_h"), F.col("_next") - 1)).alias("_at")
    )
    count = F.when(F.col("_at") == F.col("_h"), F.col(COUNT_COLUMN)).otherwise(zero)
    return gaps.where("_at >= _first").select(*keys, F.timestamp_seconds(F.col("_at") * SECONDS_PER_HOUR).alias(hour), count.alias(COUNT_COLUMN))


def gold_sparse(
    silver: DataFrame,
    as_of: str | Column,
    keys: Sequence[str] = SERIES_KEYS,
    hour: str = HOUR_COLUMN,
) -> DataFrame:
    """Production gold: counts of the hours that have calls, before ``as_of``."""
    return before(hourly_counts(silver, keys, hour), as_of, hour)


def dense_counts(
    counts: DataFrame,
    as_of: str | Column | None,
    keys: Sequence[str] = SERIES_KEYS,
    hour: str = HOUR_COLUMN,
    product: bool = False,
) -> DataFrame:
    """Gap-filled gold from hourly counts, which are read for keys, bounds and cells.

    Keys come from all counts, so a pair seen only with a null hour still gets a
    grid; the null-hour count itself matches no grid cell.
    """
    key_rows = key_product(counts, keys) if product else distinct_keys(counts, keys)
    filled = gap_fill(key_rows, counts, keys, hour)
    return filled if as_of is None else before(filled, as_of, hour)


def gold_dense(
    silver: DataFrame,
    as_of: str | Column | None,
    keys: Sequence[str] = SERIES_KEYS,
    hour: str = HOUR_COLUMN,
) -> DataFrame:
    """Gap-filled counts: every observed key combination and every hour of the global
    range before ``as_of`` (no cut when None), zeros included."""
    return dense_counts(hourly_counts(silver, keys, hour), as_of, keys, hour)


def gold_dense_product(
    silver: DataFrame,
    as_of: str | Column | None,
    keys: Sequence[str] = SERIES_KEYS,
    hour: str = HOUR_COLUMN,
) -> DataFrame:
    """As ``gold_dense`` over every combination of key values, including unseen pairs."""
    return dense_counts(hourly_counts(silver, keys, hour), as_of, keys, hour, product=True)


def ordered_series(
    gold: DataFrame, keys: Sequence[str] = SERIES_KEYS, hour: str = HOUR_COLUMN
) -> DataFrame:
    """Gold sorted by keys then hour, for output only (the sort is the last step)."""
    return gold.orderBy(*keys, hour)
