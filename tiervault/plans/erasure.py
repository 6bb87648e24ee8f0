"""Erase accounts from every table that holds them, old versions included."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tiervault.operators.erasure import events_without_accounts, history_without_accounts, lines_without_accounts
from tiervault.sources.storage import SnapshotStore

#: How each table is freed of accounts.
ERASED_FROM: Mapping[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "tier_events": events_without_accounts,
    "landing_lines": lines_without_accounts,
    "resent_lines": lines_without_accounts,
    "user_profiles": history_without_accounts,
}


class OldVersionsLeft(RuntimeError):
    """The current tables are free of the accounts, but versions that another run wrote still hold them."""


def erase_accounts(spark: SparkSession, stores: Mapping[str, SnapshotStore], accounts: DataFrame) -> DataFrame:
    """Write each table anew without ``accounts`` (column ``account``), then delete the versions before.

    Nothing is deleted until every table has its new version, so a run that dies can start over. Only versions
    written through ``stores`` are deleted; if others are left, :class:`OldVersionsLeft` lists their folders. Returns
    table_name, rows_before, rows_erased and rows_after.
    """
    report = []
    for name, store in stores.items():
        before = store.read()
        store.write(ERASED_FROM[name](before, accounts))
        rows, left = before.count(), store.read().count()
        report.append((name, rows, rows - left, left))
    others = [folder for store in stores.values() for folder in store.forget_older()]
    if others:
        raise OldVersionsLeft("delete these folders too, they may hold the accounts: " + ", ".join(others))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_after long")
