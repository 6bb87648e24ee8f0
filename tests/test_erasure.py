"""Accounts erased from events, waiting lines and history. All accounts and lines are made up for the test."""

import json

import pytest

from tests.compare import diff
from tiervault.plans.erasure import OldVersionsLeft, erase_accounts
from tiervault.sources.storage import SnapshotStore, list_dirs
from tiervault.sources.tables import DIMENSION, LANDING_LINES, RAW_EVENTS

ACCOUNTS = ["100077", " ab77 "]


def event(user, rescued=None):
    return (1, user, "Basic", "2025-01-02", None, rescued, "a.json", None)


EVENTS = [
    (event("100077"), False), (event(" 100077\t"), False), (event("ab77"), False), (event("1000770"), True), (event("1000770"), True),
    (event("5", '{"promo_code": "100077"}'), True), (event(None, "{broken 100077"), False), (event(None, "{broken 100077"), False),
    (event(None, "x1000770 ab77"), True), (event(None), True), (event("5", None), True), (event("", None), True),
]
LINES = [
    (json.dumps({"user_id": "100077", "event_id": 3}), False), ('{"user_id": 100077}', False), ('{"user_id": " ab77"}', False),
    ('{"user_id": "5", "promo_code": "100077"}', True), ('{"event_id": 100077}', False), ('{"user_id": "1000', True), ("", True), ("", True),
    ('junk "100077", cut', False), ("١100077", False),
]
SPELLS = [((user, "Basic", None, True, None), kept) for user, kept in (("100077 ", False), (None, True), ("5", True), ("5", True))]


def stores(spark, folder):
    lines = [(("f", k, text, None), kept) for k, (text, kept) in enumerate(LINES)]
    tables = {"tier_events": (RAW_EVENTS, EVENTS), "landing_lines": (LANDING_LINES, lines), "resent_lines": (LANDING_LINES, []), "user_profiles": (DIMENSION, SPELLS)}
    made, wanted = {}, {}
    for name, (schema, rows) in tables.items():
        made[name] = SnapshotStore(spark, f"{folder}/{name}", schema)
        made[name].write(spark.createDataFrame([row for row, _ in rows], schema))
        wanted[name] = [row for row, kept in rows if kept]
    return made, wanted


def test_accounts_leave_every_table_and_old_version(spark, scratch):
    made, wanted = stores(spark, scratch)
    accounts = spark.createDataFrame([(a,) for a in ACCOUNTS], "account string")
    report = {r[0]: tuple(r)[1:] for r in erase_accounts(spark, made, accounts).collect()}
    assert report == {"tier_events": (12, 5, 7), "landing_lines": (10, 6, 4), "resent_lines": (0, 0, 0), "user_profiles": (4, 1, 3)}
    for name, rows in wanted.items():
        got = sorted((tuple(r) for r in made[name].read().collect()), key=repr)
        assert got == sorted(rows, key=repr), diff(got, rows)
        assert made[name].versions() == [1] and not list_dirs(spark, made[name].path(0))
    assert {r["rows_erased"] for r in erase_accounts(spark, made, accounts).collect()} == {0}


def test_versions_of_other_runs_are_reported_not_deleted(spark, scratch):
    made, _ = stores(spark, scratch)
    reopened = {name: SnapshotStore(spark, store.root, store.schema) for name, store in made.items()}
    with pytest.raises(OldVersionsLeft, match="tier_events/v=0/attempt="):
        erase_accounts(spark, reopened, spark.createDataFrame([("100077",)], "account string"))
    assert made["tier_events"].read(0).count() == len(EVENTS)
    assert reopened["tier_events"].current_version() == 1
