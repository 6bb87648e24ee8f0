"""Checks across the raw, dimension and report layers.

Every check returns violation counts as a small DataFrame. Counts over one table are folded
into a single aggregate pass (``count_if``), so each layer is scanned once; the count checks
stay lazy, and only the readability report acts eagerly (it must catch read failures).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiervault.functions.dates import event_day
from tiervault.functions.pricing import TIER_PRICES, cents
from tiervault.operators.events import valid_events
from tiervault.operators.revenue import mrr_report
from tiervault.sources.tables import LAYER_SCHEMAS

LAYER_REPORT = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)


class LayerCheckFailed(RuntimeError):
    """At least one layer could not be read; the report is attached."""

    def __init__(self, report: DataFrame, causes: Mapping[str, Exception]):
        super().__init__("unreadable layers: " + "; ".join(f"{name}: {cause}" for name, cause in causes.items()))
        self.report = report
        self.failed = list(causes)
        self.causes = dict(causes)


def _layer_metrics(name: str, df: DataFrame) -> list[tuple[str, int]]:
    if name == "silver":
        row = df.agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("is_active")).alias("active"),
            F.count_if(~F.col("is_active")).alias("expired"),
        ).first()
        return [("total", row["total"]), ("active", row["active"]), ("expired", row["expired"])]
    metric = "tiers" if name == "gold" else "rows"
    return [(metric, df.agg(F.count(F.lit(1)).alias("n")).first()["n"])]


def layer_report(
    spark: SparkSession, layers: Mapping[str, Callable[[], DataFrame]]
) -> tuple[DataFrame, dict[str, Exception]]:
    """Status and row counts per layer; a layer that cannot be read is reported, not raised.

    ``layers`` maps ``bronze``, ``silver`` and ``gold`` to functions returning the table.
    Returns the report and, by layer, the error of each that failed.
    """
    rows: list[tuple] = []
    failed: dict[str, Exception] = {}
    for name, load in layers.items():
        try:
            metrics = _layer_metrics(name, load())
        except Exception as cause:
            failed[name] = cause
            rows.append((name, "FAILED", "error", None))
            continue
        rows.extend((name, "SUCCESS", metric, int(value)) for metric, value in metrics)
    return spark.createDataFrame(rows, LAYER_REPORT), failed


def validate_layers(spark: SparkSession, layers: Mapping[str, Callable[[], DataFrame]]) -> DataFrame:
    """:func:`layer_report`, raising :class:`LayerCheckFailed` after the report when a layer failed."""
    report, failed = layer_report(spark, layers)
    report = report.cache()
    report.count()
    if failed:
        raise LayerCheckFailed(report, failed) from next(iter(failed.values()))
    return report


def _violations(counts: DataFrame) -> DataFrame:
    """A one-row table of counts as one row per check, named after its column."""
    rows = [F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations")) for c in counts.columns]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_counts(raw: DataFrame, files: DataFrame, dim: DataFrame, report: DataFrame) -> DataFrame:
    """Reconcile counts across layers; one row per check with its violation count.

    Two aggregates answer all checks: one over files, one over users. The raw table is read once for each, every
    other table once.
    """
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("found"))
    logged = files.select("file_path", "rows_written")
    both = logged.join(per_file, logged["file_path"] == per_file["source_file"], "full")
    found = F.coalesce("found", F.lit(0))
    by_file = both.agg(
        F.count_if(F.col("file_path").isNotNull() & (found != F.col("rows_written"))).alias("file_rows"),
        F.coalesce(F.sum(F.when(F.col("file_path").isNull(), found)), F.lit(0)).alias("orphan_rows"),
    )

    held = dim.where(F.col("user_id").isNotNull()).select("user_id", F.col("is_active").alias("active"), F.lit(True).alias("held"))
    sent = valid_events(raw).select("user_id", F.lit(False).alias("active"), F.lit(False).alias("held"))
    users = held.unionAll(sent).groupBy("user_id").agg(F.count_if("active").alias("active"), F.max("held").alias("held"))
    totals = users.unionByName(report.select("total_active_users"), allowMissingColumns=True)
    by_user = totals.agg(
        F.count_if(F.col("held") & (F.col("active") == 0)).alias("no_active_row"),
        F.count_if(F.col("active") >= 2).alias("several_active"),
        F.count_if(~F.col("held")).alias("missing_users"),
        F.abs(F.coalesce(F.sum("total_active_users"), F.lit(0)) - F.coalesce(F.sum("active"), F.lit(0))).alias("gold_vs_silver"),
    )
    return _violations(by_file).unionAll(_violations(by_user))


def _schema_differs(df: DataFrame, expected: T.StructType) -> int:
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    return 0 if got == want else 1


def _with_columns(df: DataFrame, expected: T.StructType) -> DataFrame:
    """``df`` with the expected columns it lacks, as typed NULLs."""
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in expected.fields if f.name not in df.columns})


def _layer_rows(agg: DataFrame, layer: str, schema_flag: int, checks: list[str]) -> DataFrame:
    rows = [F.struct(F.lit("schema").alias("check"), F.lit(schema_flag).cast("bigint").alias("violations"))]
    rows += [F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations")) for c in checks]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(layer).alias("layer"), F.col("r.check").alias("check"), F.col("r.violations").alias("violations")
    )


def check_schema(raw: DataFrame, dim: DataFrame, report: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Schema match per layer plus column-rule violation counts, one aggregate per table.

    Schemas are compared from metadata; the counts are lazy one-row aggregates. A column that is
    missing or renamed counts as NULL in the rules that use it.
    """
    schema_flags = [
        _schema_differs(df, LAYER_SCHEMAS[name])
        for df, name in ((raw, "tier_events"), (dim, "user_profiles"), (report, "mrr_reporting"))
    ]
    raw, dim, report = (
        _with_columns(df, LAYER_SCHEMAS[name])
        for df, name in ((raw, "tier_events"), (dim, "user_profiles"), (report, "mrr_reporting"))
    )
    b = raw.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("user_id").isNotNull() & event_day("transaction_date").isNull()).alias("bad_date"),
    )
    s = dim.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(
            (F.col("is_active") & F.col("end_date").isNotNull()) | (~F.col("is_active") & F.col("end_date").isNull())
        ).alias("flag_end"),
        F.count_if(F.col("end_date") < F.col("transaction_date")).alias("end_before_start"),
    )
    expected_mrr = cents(
        F.col("total_active_users").cast("decimal(20,0)") * F.col("tier_price").cast("decimal(20,2)")
    )
    g = report.agg(F.count_if(~F.round("total_mrr", 2).eqNullSafe(expected_mrr)).alias("bad_mrr"))
    return (
        _layer_rows(b, "bronze", schema_flags[0], ["null_user", "bad_date"])
        .unionByName(
            _layer_rows(
                s, "silver", schema_flags[1], ["null_user", "flag_end", "end_before_start"]
            )
        )
        .unionByName(_layer_rows(g, "gold", schema_flags[2], ["bad_mrr"]))
    )


def check_mrr(dim: DataFrame, report: DataFrame, prices: Mapping[str, float] = TIER_PRICES) -> DataFrame:
    """Recomputed revenue per tier against the published report (NULL tiers match)."""
    exp = mrr_report(dim, None, prices).select(
        F.col("subscription_tier").alias("e_tier"),
        F.col("total_active_users").alias("expected_users"),
        F.col("total_mrr").alias("expected_mrr"),
    )
    rep = report.select(
        F.col("subscription_tier").alias("r_tier"),
        F.col("total_active_users").alias("reported_users"),
        F.col("total_mrr").alias("reported_mrr"),
    )
    j = exp.join(rep, exp["e_tier"].eqNullSafe(rep["r_tier"]), "full_outer")
    both = F.col("expected_users").isNotNull() & F.col("reported_users").isNotNull()
    agree = both & (F.col("expected_users") == F.col("reported_users")) & (
        F.round("expected_mrr", 2) == F.round("reported_mrr", 2)
    )
    return j.select(
        F.when(F.col("expected_users").isNotNull(), F.col("e_tier")).otherwise(F.col("r_tier")).alias("subscription_tier"),
        "expected_users",
        "reported_users",
        "expected_mrr",
        "reported_mrr",
        F.coalesce(agree, F.lit(False)).alias("matches"),
    )
