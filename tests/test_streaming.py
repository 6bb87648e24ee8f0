"""Landing ingest and first-delivery dedup on small landing folders made up for the tests."""

import datetime as dt
import os
from pathlib import Path

import pytest
from tiervault.sources.storage import TableUnreadable
from tiervault.sources.tables import RAW_EVENTS
from tiervault.streaming.bursts import stream_bursts
from tiervault.streaming.dedup import first_deliveries, stream_first_deliveries


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def put(folder, name, lines, when):
    os.makedirs(local(folder), exist_ok=True)
    target = os.path.join(local(folder), name)
    with open(target, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    t = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(target, (t, t))


# Landing lines made up for the tests.
FILE_A = [
    '{"event_id": 1, "user_id": "a", "subscription_tier": "Basic", "transaction_date": "2026-01-01", "channel": "web"}',
    "",
    '{"event_id": 2, "user_id": 1001, "subscription_tier": "Ultra", "transaction_date": "2026-01-02", "coupon_pct": 5}',
    '{"event_id": 3, "user_i',
    "   ",
]
FILE_B = ['{"event_id": 4, "user_id": "b", "subscription_tier": "Premium", "transaction_date": "2026-01-03"}', "[]"]
FILE_OLD = ['{"event_id": 9, "user_id": "z", "subscription_tier": "Basic", "transaction_date": "2026-01-01"}']


def raw_row(event_id, user, ingested, source, tier="Basic"):
    return (event_id, user, tier, "2026-01-01", "web", None, source, ingested)


def test_stream_dedup_keeps_earliest_copy_across_batches(spark, scratch):
    t = dt.datetime
    batches = [
        [raw_row(1, "a", t(2026, 1, 1), "f1", "Basic"), raw_row(2, "b", t(2026, 1, 1), "f1")],
        [raw_row(1, "a", t(2026, 1, 9), "f2", "Premium"), raw_row(3, "c", t(2026, 1, 9), "f2"), raw_row(None, None, t(2026, 1, 9), "f2")],
        [raw_row(3, "c", t(2026, 1, 9), "f0", "Ultra"), raw_row(2, "b", t(2026, 2, 1), "f3", "Ultra")],
    ]
    src = f"{scratch}/raw"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_EVENTS).coalesce(1).write.mode("append").parquet(src)
    got = stream_first_deliveries(spark, src, f"{scratch}/out", f"{scratch}/_ck", files_per_batch=1)
    picked = sorted((r["event_id"], r["subscription_tier"], r["source_file"]) for r in got.collect())
    assert picked == [(1, "Basic", "f1"), (2, "Basic", "f1"), (3, "Ultra", "f0")]
    everything = spark.read.parquet(src)
    assert sorted(first_deliveries(everything).collect()) == sorted(got.collect())


def test_first_deliveries_from_a_folder_of_part_files(spark, scratch):
    rows = [(k % 30, "u", "Basic", "2026-01-01", "web", None, f"f{k}", dt.datetime(2026, 1, 1 + k % 9)) for k in range(90)]
    raw = spark.createDataFrame(rows, RAW_EVENTS)
    raw.repartition(5).write.parquet(f"{scratch}/tier_events.parquet")
    out = stream_first_deliveries(spark, f"{scratch}/tier_events.parquet", f"{scratch}/first", f"{scratch}/_c")
    assert sorted(map(str, out.collect())) == sorted(map(str, first_deliveries(raw).collect())) and out.count() == 30


def test_bursts_are_lengthened_joined_and_replaced(spark, scratch):
    """Days of January 2026; the second wave joins two bursts, the third repeats a delivery and brings another user."""
    waves = [
        [(1, "a", 1, "Basic"), (2, "a", 8, "Ultra"), (3, "a", 22, "Basic"), (4, "b", 5, None)],
        [(5, "a", 15, "Basic")],
        [(5, "a", 15, "Basic"), (None, "b", 13, "x"), (6, "c", 3, "Basic"), (7, None, 3, "Basic")],
    ]
    want = [
        {("a", 1, 8, 2, 2), ("a", 22, 22, 1, 1), ("b", 5, 5, 1, 0)},
        {("a", 1, 22, 4, 2), ("b", 5, 5, 1, 0)},
        {("a", 1, 22, 4, 2), ("b", 5, 5, 1, 0), ("b", 13, 13, 0, 1), ("c", 3, 3, 1, 1)},
    ]
    for rows, bursts in zip(waves, want):
        made = [(i, u, tier, f"2026-01-{d:02d}", None, None, "f", dt.datetime(2026, 2, 1)) for i, u, d, tier in rows]
        spark.createDataFrame(made, RAW_EVENTS).write.mode("append").parquet(f"{scratch}/raw")
        found = stream_bursts(spark, f"{scratch}/raw", f"{scratch}/out", f"{scratch}/_checkpoint", files_per_batch=2)
        assert {(r["user_id"], r["first_day"].day, r["last_day"].day, r["events"], r["tiers"]) for r in found.collect()} == bursts


def test_type_inference_keeps_no_lines(spark):
    """Counts per field are all that a task holds, and a line that repeats a field counts once."""
    from tiervault.operators.landing import infer_field_types

    lines = [("f", 1, '{"a": 1, "a": 2, "b": null}', None), ("f", 2, '{"a": 3.5}', None), ("g", 1, '{"b": true}', None)]
    types = infer_field_types(spark.createDataFrame(lines, "file_path string, line_no long, line string, arrived_at timestamp"))
    assert {tuple(r) for r in types.collect()} == {("a", "double", 2), ("b", "boolean", 2)}
    groups = [line for line in types._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate" in line]
    assert len(groups) == 1 and "line_no" not in groups[0]


def test_known_facts_are_read_without_a_pass_to_remove_copies(spark, scratch):
    from tiervault.sources.storage import write_part
    from tiervault.streaming.bursts import FACTS, activity_bursts, facts_of

    for part, user in (("batch=0", "a"), ("batch=1", "a"), ("batch=2", "b")):
        write_part(spark.createDataFrame([(user, dt.date(2026, 1, 5), 1, "Basic")], FACTS), f"{scratch}/facts", part)
    known = facts_of(spark.createDataFrame([("a",)], "user_id string"), scratch)
    assert "Aggregate" not in known._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r)[3:] for r in activity_bursts(known).collect()] == [(1, 1)]
