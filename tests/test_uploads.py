"""Files uploaded again: found by content, and their new events recovered. All rows are made up."""

import json

import pytest

from tests.compare import diff
from tests.conftest import lake
from tiervault.operators.uploads import repeated_files, skipped_lines, unseen_events
from tiervault.plans import jobs
from tiervault.sources.tables import COMMITTED_FILES, LANDING_LINES, RAW_EVENTS

FIELDS = ("event_id", "user_id", "subscription_tier", "transaction_date", "channel")


def raw_row(event_id, source, rescued=None):
    event = (None,) * 5 if event_id is None else (event_id, f"u{event_id}", "Basic", "2025-01-02", None)
    return (*event, rescued, source, None)


def line(event_id):
    return json.dumps({"transaction_date": "2025-01-02", "event_id": event_id, "user_id": f"u{event_id}", "subscription_tier": "Basic"})


def tables(spark, files, raw, committed):
    rows = [(path, k + 1, text, None) for path, texts in files.items() for k, text in enumerate(texts)]
    return (
        spark.createDataFrame(rows, LANDING_LINES),
        spark.createDataFrame([(path, None, 0) for path in committed], COMMITTED_FILES),
        spark.createDataFrame(raw, RAW_EVENTS),
    )


def test_repeated_files_need_every_line_as_often(spark):
    files = {
        "whole": [line(2), "", line(1), "junk", line(1)],
        "part": [line(1), "junk"],
        "too often": [line(2), line(2)],
        "one new": [line(1), line(9)],
        "blank": ["", "  "],
        "a": [line(1)],
    }
    raw = [raw_row(1, "a"), raw_row(1, "a"), raw_row(2, "a"), raw_row(None, "a", "junk"), raw_row(None, "b", "junk"), raw_row(1, "unlisted")]
    found = repeated_files(*tables(spark, files, raw, ["a", "b"])[:2], tables(spark, files, raw, [])[2]).collect()
    assert {tuple(r) for r in found} == {("whole", "a", 5 - 1, True), ("part", "a", 2, False)}


def test_contents_of_files_are_never_broadcast(spark, scratch, capsys):
    stored = []
    for k, table in enumerate(tables(spark, {"new": [line(1)]}, [raw_row(1, "a")], ["a"])):
        table.write.parquet(f"{scratch}/{k}")
        stored.append(spark.read.parquet(f"{scratch}/{k}"))
    repeated_files(*stored).explain()
    joins = [row for row in capsys.readouterr().out.splitlines() if "Join" in row and "event" in row]
    assert len(joins) == 3 and all("SortMergeJoin" in row for row in joins)


def test_skipped_lines_give_unseen_events_only(spark):
    files = {"a": [line(1), line(5), line(5), "junk", ""], "new": [line(7)]}
    lines, committed, raw = tables(spark, files, [raw_row(1, "a"), raw_row(None, "a", "x")], ["a"])
    parsed = skipped_lines(lines, committed)
    assert [r["event_id"] for r in unseen_events(parsed, raw).collect()] == [5, 5]
    assert [r["text"] for r in parsed.where("event_id IS NULL").collect()] == ["junk"]
    again = raw.unionByName(tables(spark, {"a": [""]}, [raw_row(5, "a")], [])[2])
    assert unseen_events(parsed, again).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_duplicate_files_match_a_plain_comparison(spark, name):
    from collections import Counter, defaultdict

    folder = lake(name)
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    committed = {r["file_path"] for r in read("ingested_files").collect()}
    old, new = defaultdict(Counter), defaultdict(Counter)
    for r in read("tier_events").collect():
        event = tuple(r[f] for f in FIELDS)
        old[r["source_file"]][event if any(v is not None for v in event) else r["rescued_data"]] += 1
    for r in read("landing_lines").unionByName(read("resent_lines")).collect():
        if r["file_path"] in committed or not r["line"].strip():
            continue
        try:
            value = json.loads(r["line"])
        except ValueError:
            value = None
        event = r["line"]
        if isinstance(value, dict):
            event = tuple(str(v) if f == "user_id" and v is not None else v for f, v in ((f, value.get(f)) for f in FIELDS))
        new[r["file_path"]][event] += 1
    want = {
        (path, source, sum(lines.values()), lines == rows)
        for path, lines in new.items() for source, rows in old.items() if source in committed and lines <= rows
    }
    got = [tuple(r) for r in jobs.landing_duplicate_files(spark, folder).collect()]
    assert want and sorted(got) == sorted(want), diff(got, list(want))
