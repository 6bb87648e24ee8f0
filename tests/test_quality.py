"""Layer checks pass on consistent layers and count each deliberately broken rule."""

import datetime as dt

from pyspark.sql import functions as F

from tiervault.operators import quality
from tiervault.operators.revenue import mrr_report
from tiervault.sources.tables import COMMITTED_FILES, DIMENSION, RAW_EVENTS

D = dt.date
T0 = dt.datetime(2026, 1, 5)


def layers(spark):
    """Three small consistent layers, made up for the tests."""
    raw = spark.createDataFrame(
        [
            (1, "a", "Basic", "2026-01-01", "web", None, "f1", T0),
            (2, "b", "Ultra", "2026-01-02", "web", None, "f1", T0),
        ],
        RAW_EVENTS,
    )
    files = spark.createDataFrame([("f1", T0, 2)], COMMITTED_FILES)
    dim = spark.createDataFrame([("a", "Basic", D(2026, 1, 1), True, None), ("b", "Ultra", D(2026, 1, 2), True, None)], DIMENSION)
    report = mrr_report(dim, "2026-01-31")
    return raw, files, dim, report


def as_dict(df, key="check"):
    return {r[key]: r["violations"] for r in df.collect()}


def test_consistent_layers_have_no_violations(spark):
    raw, files, dim, report = layers(spark)
    assert set(as_dict(quality.check_counts(raw, files, dim, report)).values()) == {0}
    assert {r["violations"] for r in quality.check_schema(raw, dim, report).collect()} == {0}
    assert all(r["matches"] for r in quality.check_mrr(dim, report).collect())


def test_broken_layers_are_counted(spark):
    raw, files, dim, report = layers(spark)
    raw = raw.unionByName(spark.createDataFrame([(3, "c", "Basic", "soon", None, None, "f9", T0), (4, None, "Basic", "2026-01-01", None, None, "f1", T0), (5, "e", "Trial", "2026-01-03", None, None, "f1", T0)], RAW_EVENTS))
    dim = dim.unionByName(spark.createDataFrame([("a", "Premium", D(2026, 1, 5), True, D(2026, 1, 1)), ("d", "Basic", D(2026, 1, 1), False, None)], DIMENSION))
    counts = as_dict(quality.check_counts(raw, files, dim, report))
    assert counts == {"file_rows": 1, "orphan_rows": 1, "no_active_row": 1, "several_active": 1, "missing_users": 1, "gold_vs_silver": 1}
    schema = {(r["layer"], r["check"]): r["violations"] for r in quality.check_schema(raw, dim, report.withColumn("total_mrr", F.lit(1.0))).collect()}
    assert schema[("bronze", "null_user")] == 1 and schema[("bronze", "bad_date")] == 1
    assert schema[("silver", "flag_end")] == 2 and schema[("silver", "end_before_start")] == 1
    assert schema[("gold", "bad_mrr")] == 2 and schema[("gold", "schema")] == 0
    assert quality.check_schema(raw.drop("channel"), dim, report).where("layer = 'bronze' AND check = 'schema'").first()["violations"] == 1
    mism = {r["subscription_tier"]: r["matches"] for r in quality.check_mrr(dim, report).collect()}
    assert mism == {"Basic": True, "Ultra": True, "Premium": False}


def test_layer_report_keeps_going_after_a_failure(spark):
    raw, files, dim, report = layers(spark)

    def broken():
        return spark.read.parquet("/nonexistent/gold")

    rep, failed = quality.layer_report(spark, {"bronze": lambda: raw, "silver": lambda: dim, "gold": broken})
    assert list(failed) == ["gold"] and "nonexistent" in str(failed["gold"])
    rows = {(r["layer"], r["metric"]): (r["status"], r["value"]) for r in rep.collect()}
    assert rows == {
        ("bronze", "rows"): ("SUCCESS", 2),
        ("silver", "total"): ("SUCCESS", 2),
        ("silver", "active"): ("SUCCESS", 2),
        ("silver", "expired"): ("SUCCESS", 0),
        ("gold", "error"): ("FAILED", None),
    }
    try:
        quality.validate_layers(spark, {"bronze": lambda: raw, "gold": broken})
    except quality.LayerCheckFailed as exc:
        assert exc.failed == ["gold"] and exc.__cause__ is exc.causes["gold"]
    else:
        raise AssertionError("a failed layer must fail the run")
