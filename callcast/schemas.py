"""Declared schemas of the call tables.

The source sends JSON records whose attributes are the bronze columns other than
``day``. Declaring the record schema (instead of inferring it per load) keeps the
column types stable when a page happens to hold only nulls in some attribute.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Attribute columns of one call record, in the order the source sends them.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("incident_id", T.StringType()),
    ("called_at", T.LongType()),
    ("priority", T.StringType()),
    ("council_district", T.DoubleType()),
    ("call_code", T.StringType()),
    ("call_description", T.StringType()),
    ("category", T.StringType()),
    ("officer_initiated", T.StringType()),
    ("zip_code", T.StringType()),
    ("neighborhood", T.StringType()),
    ("block_address", T.StringType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("intake_minutes", T.DoubleType()),
    ("dispatch_minutes", T.DoubleType()),
    ("travel_minutes", T.DoubleType()),
    ("total_response_minutes", T.DoubleType()),
]

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# A page body: {"features": [{"attributes": {...}}, ...], ...}; other keys are ignored.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(T.StructType([T.StructField("attributes", RECORD_SCHEMA, True)])),
            True,
        )
    ]
)

# The same body with attributes kept as text per key, for schema discovery.
PAGE_MAP_SCHEMA = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [T.StructField("attributes", T.MapType(T.StringType(), T.StringType()), True)]
                )
            ),
            True,
        )
    ]
)

# Bronze: the record attributes plus the day stamp of the load that stored the row.
BRONZE_COLUMNS: list[str] = RECORD_COLUMNS[:4] + ["day"] + RECORD_COLUMNS[4:]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField(n, RECORD_SCHEMA[n].dataType if n != "day" else T.StringType(), True)
        for n in BRONZE_COLUMNS
    ]
)

SERIES_KEYS: list[str] = ["council_district", "priority"]
HOUR_COLUMN = "called_at_hour"
COUNT_COLUMN = "call_count"
FORECAST_COLUMN = "call_count_forecast"

GEOMETRY_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType(), True),
        T.StructField(
            "coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))), True
        ),
    ]
)

# One row per HTTP request of a load, as stored by the page collector.
PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("since_date", T.StringType()),
        T.StructField("result_offset", T.LongType()),
        T.StructField("reported_count", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Silver: bronze with district and priority as code labels, plus event-time columns.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name == "council_district" else f.dataType, True)
        for f in BRONZE_SCHEMA.fields
    ]
    + [
        T.StructField("called_at_timestamp", T.TimestampType()),
        T.StructField("called_at_date", T.DateType()),
        T.StructField("called_at_hour", T.TimestampType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("council_district", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField(HOUR_COLUMN, T.TimestampType()),
        T.StructField(COUNT_COLUMN, T.LongType()),
    ]
)
