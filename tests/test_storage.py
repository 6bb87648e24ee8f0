"""Snapshot folders: half-written versions stay invisible, unreadable ones fail loudly."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from tiervault.sources import storage
from tiervault.sources.storage import SnapshotStore, committed_parts, read_parts, write_part
from tiervault.sources.tables import DIMENSION

ROWS = [("u", "Basic", None, True, None)]


def dim(spark, rows):
    import datetime as dt

    return spark.createDataFrame([(u, t, dt.date(2026, 1, 1), a, e) for u, t, _, a, e in rows], DIMENSION)


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_missing_store_reads_none(spark, scratch):
    store = SnapshotStore(spark, scratch, DIMENSION)
    assert store.read() is None and store.current_version() is None


def test_half_written_version_is_ignored(spark, scratch):
    store = SnapshotStore(spark, scratch, DIMENSION)
    v = store.write(dim(spark, ROWS))
    dim(spark, ROWS * 3).write.parquet(store.path(v + 1))  # no completion mark
    assert store.current_version() == v
    assert store.read().count() == 1
    assert store.write(dim(spark, ROWS * 2)) == v + 2
    assert store.read().count() == 2


def test_parts_are_read_only_when_marked(spark, scratch):
    write_part(dim(spark, ROWS), scratch, "batch=000000001")
    dim(spark, ROWS).write.parquet(f"{scratch}/batch=000000002")
    assert committed_parts(spark, scratch) == ["batch=000000001"]
    assert read_parts(spark, scratch, DIMENSION).count() == 1


def test_clustered_copy_files_hold_disjoint_user_ranges(spark):
    import pyarrow.parquet as pq

    from tests.conftest import lake
    from tiervault.plans import jobs

    df = jobs.bronze_clustered_copy(spark, lake("sf0.01"))
    files = [local(f) for f in df.inputFiles()]
    ranges, null_files = [], 0
    for f in files:
        col = pq.read_table(f, columns=["user_id"]).column("user_id").to_pylist()
        keys = [k for k in col if k is not None]
        if len(keys) < len(col):
            assert not keys, "NULL user ids share a file with other ids"
            null_files += 1
            continue
        if keys:
            ranges.append((min(keys), max(keys)))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 < lo2 or (lo1 == hi1 == lo2 == hi2), f"overlap {lo1}..{hi1} / {lo2}..{hi2}"
    assert null_files >= 1
    assert df.count() == spark.read.parquet(lake("sf0.01") + "/tier_events.parquet").count()


def test_heavy_key_gets_files_of_its_own(spark, scratch):
    import pyarrow.parquet as pq

    from tiervault.sources.clustered import write_clustered

    hot = "u20+"  # between the other keys
    rows = [(f"u{i % 40:02d}", i) for i in range(400)] + [(hot, i) for i in range(1000)] + [(None, i) for i in range(5)]
    df = spark.createDataFrame(rows, "user_id string, n long")
    write_clustered(df, f"{scratch}/out", "user_id", rows_per_file=300)
    back = spark.read.parquet(f"{scratch}/out").drop("segment")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    hot_files = 0
    ranges = []
    for f in back.inputFiles():
        keys = pq.read_table(local(f), columns=["user_id"]).column("user_id").to_pylist()
        present = {k for k in keys if k is not None}
        if hot in present:
            assert present == {hot} and None not in keys
            hot_files += 1
            ranges.append((hot, hot))
        elif present:
            assert None not in keys
            ranges.append((min(present), max(present)))
    assert hot_files >= 4
    ranges.sort()
    assert all(a[1] < b[0] or a == b == (hot, hot) for a, b in zip(ranges, ranges[1:]))


def test_a_snapshot_that_lost_a_file_is_unreadable(spark, scratch):
    """The loss is made up by a snapshot whose completion mark lists one file more."""
    store = SnapshotStore(spark, f"{scratch}/lost", DIMENSION)
    store.write(spark.createDataFrame([], DIMENSION))
    assert store.read().count() == 0
    part, attempt = store.data_path(0).rsplit("/", 1)
    storage.write_text(spark, f"{part}/{storage.MARKER}.{attempt}", '{"part-9.parquet": 10}')
    with pytest.raises(storage.TableUnreadable):
        store.read()


def test_keys_below_by_halving(spark):
    from tiervault.sources.clustered import _keys_below

    for known in (["b"], ["b", "d"], ["a", "c", "e", "g", "i"], [f"k{i:03d}" for i in range(64)]):
        keys = sorted({*known, "", "a", "bb", "d", "f", "k0305", "z", "é"})
        df = spark.createDataFrame([(k,) for k in keys], "k string")
        got = {r["k"]: r["n"] for r in df.select("k", _keys_below(F.col("k"), known).alias("n")).collect()}
        assert got == {k: sum(x < k for x in known) for k in keys}
