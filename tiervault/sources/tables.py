"""Table layout of a subscription lake folder and the schema of each layer.

A lake folder holds one Parquet dataset per table, named ``<table>.parquet``:

- ``tier_events``: raw events, append-only, duplicates kept (the raw layer).
- ``ingested_files``: landing files the ingest committed, with row counts.
- ``landing_lines``: files waiting in the landing folder, one row per line.
- ``user_profiles``: the type-2 tier history (the dimension).
- ``mrr_reporting``: the published revenue report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("subscription_tier", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("rescued_data", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

DIMENSION = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("subscription_tier", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("end_date", T.DateType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("subscription_tier", T.StringType()),
        T.StructField("total_active_users", T.LongType()),
        T.StructField("tier_price", T.DoubleType()),
        T.StructField("total_mrr", T.DoubleType()),
        T.StructField("report_date", T.DateType()),
    ]
)

REVENUE_CUBE = T.StructType(
    [
        T.StructField("summed_over", T.StringType()),
        T.StructField("subscription_tier", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("signup_month", T.DateType()),
        T.StructField("total_active_users", T.LongType()),
        T.StructField("total_mrr", T.DoubleType()),
    ]
)

COMMITTED_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("rows_written", T.LongType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_EVENTS.fields]
DIMENSION_COLUMNS = [f.name for f in DIMENSION.fields]
REPORT_COLUMNS = [f.name for f in REPORT.fields]

# Schema each layer must have, for integrity checks.
LAYER_SCHEMAS = {"tier_events": RAW_EVENTS, "user_profiles": DIMENSION, "mrr_reporting": REPORT}


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read one table of a lake folder."""
    return spark.read.parquet(table_path(lake_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in its order."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
