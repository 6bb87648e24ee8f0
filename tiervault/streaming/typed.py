"""Ingest of landing files with inferred column types that are stored once.

The first batch that brings lines infers a type for each field and stores the types; every later batch, of
this run or another, loads them and infers nothing. Each field has a column of its type. Values
that don't fit it, and fields that the stored types don't know, stay in ``rescued_data`` as a JSON object, so
no value is lost and the table keeps one schema however the uploads drift.

Beside its rows each batch stores how many values of each field were loaded and how many rescued.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiervault.functions.jsonlines import is_blank, rescued_fields, typed_value, with_line_object
from tiervault.operators.landing import infer_field_types
from tiervault.sources import storage
from tiervault.sources.landing import load_inferred_types, store_inferred_types
from tiervault.streaming.file_log import batch_parts
from tiervault.streaming.ingest import IngestPaths, read_appended, run_ingest

#: Columns beside the typed ones.
OWN_COLUMNS = {"rescued_data": "string", "source_file": "string", "ingested_at": "timestamp"}
_FIT = "field string, stored_type string, loaded bigint, rescued bigint"


def column_names(fields: list[str]) -> dict[str, str]:
    """A column for each field. Names that differ only in case, or meet another column, get a number."""
    taken, names = set(OWN_COLUMNS), {}
    for field in sorted(fields):
        name, n = field or "_", 1
        while name.lower() in taken:
            n += 1
            name = f"{field}_{n}"
        taken.add(name.lower())
        names[field] = name
    return names


class StoredTypes:
    """The field types stored at ``location``; batches parse their lines by them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self.types = self._load()

    def _load(self) -> dict[str, str] | None:
        known = load_inferred_types(self.spark, self.location)
        return None if known is None else {r["field"]: r["spark_type"] for r in known.collect()}

    def schema(self) -> T.StructType:
        """The raw table's schema."""
        names, types = column_names(list(self.types or ())), self.types or {}
        columns = [f"`{names[f]}` {types[f]}" for f in names] + [f"{c} {t}" for c, t in OWN_COLUMNS.items()]
        return T.StructType.fromDDL(", ".join(columns))

    def _fits(self, name: Column, value: Column) -> Column:
        """Whether a field's non-null value can stand in its column."""
        types = self.types or {}
        by_type = {t: [f for f, known in types.items() if known == t] for t in sorted(set(types.values()))}
        return reduce(or_, [name.isin(*fields) & typed_value(value, t).isNotNull() for t, fields in by_type.items()], F.lit(False))

    def rows(self, lines: DataFrame, part: str) -> DataFrame:
        """Typed rows of a batch's lines; a batch that comes first infers and stores the types."""
        kept = lines.where(F.col("line").isNotNull() & ~is_blank("line"))
        if self.types is None:
            place = kept.select("file_path", F.monotonically_increasing_id().alias("line_no"), "line", F.lit(None).alias("arrived_at"))
            store_inferred_types(infer_field_types(place), self.location)
            self.types = self._load()
        parsed = with_line_object(kept)
        storage.write_part(self._fit(parsed), f"{self.location}/fit", part, files=1)
        obj = F.col("line_object")
        names = column_names(list(self.types))
        values = [typed_value(obj[f], self.types[f]).alias(names[f]) for f in names]

        def misfit(name: Column, value: Column) -> Column:
            known = name.isin(*self.types) if self.types else F.lit(False)
            return ~known | (~F.is_variant_null(value) & ~self._fits(name, value))

        rescued = F.when(obj.isNotNull(), rescued_fields(obj, misfit)).otherwise(F.col("line"))
        return parsed.select(*values, rescued.alias("rescued_data"), F.col("file_path").alias("source_file"))

    def _fit(self, parsed: DataFrame) -> DataFrame:
        fields = parsed.select(F.explode("line_object").alias("field", "value"))
        marked = fields.select("field", (~F.is_variant_null("value")).alias("known"), self._fits(F.col("field"), F.col("value")).alias("fits"))
        counts = marked.groupBy("field").agg(
            F.count_if(F.col("known") & F.col("fits")).alias("loaded"), F.count_if(F.col("known") & ~F.col("fits")).alias("rescued")
        )
        types = self.spark.createDataFrame(list((self.types or {}).items()), "field string, stored_type string")
        return counts.join(F.broadcast(types), "field", "left").select("field", "stored_type", "loaded", "rescued")


def run_typed_ingest(
    spark: SparkSession,
    paths: IngestPaths,
    types_dir: str,
    *,
    prior_log: DataFrame | None = None,
    prefix: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Drain pending landing files into a typed raw table; returns how this run's values fitted.

    One row per field met: field, stored_type (NULL if the stored types don't know it), loaded and rescued
    values. Null values count in neither. The types live in ``types_dir``.
    """
    before = set(batch_parts(spark, paths.log_dir))
    run_ingest(
        spark, paths, prior_log=prior_log, prefix=prefix, files_per_batch=files_per_batch, parse=StoredTypes(spark, types_dir).rows
    )
    new = [p for p in batch_parts(spark, paths.log_dir) if p not in before]
    fit = storage.read_parts(spark, f"{types_dir.rstrip('/')}/fit", T.StructType.fromDDL(_FIT), new)
    return fit.groupBy("field", "stored_type").agg(F.sum("loaded").alias("loaded"), F.sum("rescued").alias("rescued"))


def read_typed(spark: SparkSession, paths: IngestPaths, types_dir: str) -> DataFrame:
    """All rows of the typed raw table."""
    return read_appended(spark, paths, StoredTypes(spark, types_dir).schema())
