"""Operators over landing lines ``(file_path, line_no, line, arrived_at)``.

Landing files are JSON Lines; these profile them before or beside ingestion: which files are
pending, which lines are malformed, which fields arrive that the raw table has no column for,
and what types the fields carry. A lines table can come from files with
:func:`tiervault.sources.landing.read_landing_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.functions.jsonlines import DECLARED_FIELDS, value_kind, with_line_kind, with_line_object


def pending_lines(lines: DataFrame, committed: DataFrame) -> DataFrame:
    """Lines of files whose path the committed-file log does not list."""
    done = committed.select(F.col("file_path"))
    return lines.join(done, "file_path", "left_anti")


def malformed_lines(lines: DataFrame, committed: DataFrame) -> DataFrame:
    """Non-blank lines of pending files that are not exactly one JSON object."""
    pend = with_line_kind(pending_lines(lines, committed))
    return pend.where(F.col("kind") == "malformed").select("file_path", "line_no", "line", "arrived_at")


def file_inventory(lines: DataFrame, committed: DataFrame) -> DataFrame:
    """Per landing file: line counts by kind, whether the log lists it, and its arrival."""
    kinds = with_line_kind(lines.select("file_path", "arrived_at", "line"))
    per_file = kinds.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "object").alias("object_lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
        F.max("arrived_at").alias("arrived_at"),
    )
    done = committed.select(F.col("file_path").alias("done_path")).distinct()
    j = per_file.join(done, per_file["file_path"] == done["done_path"], "left")
    return j.select(
        "file_path",
        "lines",
        "blank_lines",
        "object_lines",
        "malformed_lines",
        F.col("done_path").isNotNull().alias("already_committed"),
        "arrived_at",
    )


def _object_fields(lines: DataFrame) -> DataFrame:
    """One row per (object line, top-level field): key, JSON value, and the line's location.

    ``first`` is false where the line has named the field before, so lines are counted without comparing them.
    """
    objs = with_line_object(lines.select("file_path", "line_no", "arrived_at", "line"))
    place = ["file_path", "line_no", "arrived_at"]
    fields = objs.select(*place, F.map_keys("line_object").alias("names"), F.posexplode("line_object").alias("at", "field", "value"))
    return fields.select(*place, "field", "value", (F.array_position("names", F.col("field")) == F.col("at") + 1).alias("first"))


def schema_drift(lines: DataFrame, declared: tuple[str, ...] = DECLARED_FIELDS) -> DataFrame:
    """Fields of object lines outside the declared columns: lines, files and first arrival."""
    fields = _object_fields(lines).where(~F.col("field").isin(*declared))
    per_line = fields.select("file_path", "line_no", "arrived_at", "field").distinct()
    return per_line.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_path").alias("files"),
        F.min("arrived_at").alias("first_seen"),
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Spark type of each top-level field over all object lines.

    ``bigint`` when every non-null value is a whole number within 64 bits, ``double`` when
    every non-null value is a number and some are fractional, ``boolean`` when all are
    booleans, otherwise ``string`` (strings, mixed kinds, or only nulls). Every task keeps one row of counts per
    field, however many lines it reads.
    """
    kinds = _object_fields(lines).select("field", "first", value_kind(F.col("value")).alias("kind"))
    agg = kinds.groupBy("field").agg(
        F.count_if("first").alias("lines_with_field"),
        F.count_if(F.col("kind") != "null").alias("non_null"),
        F.count_if(F.col("kind") == "whole").alias("whole"),
        F.count_if(F.col("kind") == "wide").alias("wide"),
        F.count_if(F.col("kind") == "fraction").alias("fraction"),
        F.count_if(F.col("kind") == "boolean").alias("boolean"),
    )
    numbers = F.col("whole") + F.col("wide") + F.col("fraction")
    spark_type = (
        F.when(F.col("non_null") == 0, F.lit("string"))
        .when(F.col("whole") == F.col("non_null"), F.lit("bigint"))
        .when((numbers == F.col("non_null")) & (F.col("fraction") > 0), F.lit("double"))
        .when(F.col("boolean") == F.col("non_null"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return agg.select("field", spark_type.alias("spark_type"), "lines_with_field")
