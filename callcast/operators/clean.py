"""Silver: keep well-formed calls, label them and derive event-time columns.

Every function is a stateless projection or filter, so the same code cleans a
batch DataFrame and a streaming DataFrame read from bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import district_code, priority_code
from ..functions.time import instant_from_millis, utc_date_from_millis, utc_hour_from_millis


def valid_priority(bronze: DataFrame, low: str = "1", high: str = "5") -> DataFrame:
    """Rows whose priority text lies between ``low`` and ``high`` in code-point order.

    This is a text range, so '10', '2A' and '3.0' pass while '', ' 2', '5 ', '0',
    '6' and a full-width digit drop; null drops.
    """
    return bronze.where(F.col("priority").between(F.lit(low), F.lit(high)))


def valid_district(bronze: DataFrame, low: float = 1.0, high: float = 7.0) -> DataFrame:
    """Rows whose council district number lies in ``[low, high]``; null and NaN drop."""
    d = F.col("council_district")
    return bronze.where(~F.isnan(d) & d.between(F.lit(low), F.lit(high)))


def rejected_calls(bronze: DataFrame) -> DataFrame:
    """The rows that silver leaves out, with the ``reason``: ``priority``, ``district`` or ``both``."""
    priority_ok = F.coalesce(F.col("priority").between("1", "5"), F.lit(False))
    district = F.col("council_district")
    district_ok = F.coalesce(~F.isnan(district) & district.between(1.0, 7.0), F.lit(False))
    reason = (
        F.when(~priority_ok & ~district_ok, "both").when(~priority_ok, "priority").when(~district_ok, "district")
    )
    return bronze.withColumn("reason", reason).where(F.col("reason").isNotNull())


def rejected_per_day(bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rejected rows per load day and reason, beside all rows loaded that day."""
    loaded = bronze.groupBy(F.col("day").alias("_day")).agg(F.count(F.lit(1)).alias("loaded"))
    counts = rejected.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    return counts.join(loaded, F.col("day").eqNullSafe(F.col("_day"))).select("day", "reason", "rejected", "loaded")


def code_labels(valid: DataFrame) -> DataFrame:
    """Replace the district number by ``D<integer part>`` and the priority by ``P<text>``."""
    return valid.withColumns(
        {
            "council_district": district_code(F.col("council_district")),
            "priority": priority_code(F.col("priority")),
        }
    )


def event_time_columns(df: DataFrame, source: str = "called_at") -> DataFrame:
    """Add the call instant, its UTC date and its UTC start of hour from epoch milliseconds."""
    ms = F.col(source)
    return df.withColumns(
        {
            "called_at_timestamp": instant_from_millis(ms),
            "called_at_date": utc_date_from_millis(ms),
            "called_at_hour": utc_hour_from_millis(ms),
        }
    )


def clean_calls(bronze: DataFrame) -> DataFrame:
    """Batch or streaming silver: valid priority and district, code labels, event time.

    Repeated bronze rows stay; a null ``called_at`` keeps its row with null times.
    """
    return event_time_columns(code_labels(valid_district(valid_priority(bronze))))
