"""The subscription revenue pipeline as one Spark application.

Steps, in order, each stopping the run when it fails and leaving earlier outputs in place:

1. ingest pending landing files into the raw folder and log them;
2. refresh the tier dimension from all raw events, old and new, as a new snapshot (an
   unreadable current snapshot fails the step instead of starting over);
3. publish the revenue report as the report table's new version (readers see only the
   newest complete one, so it replaces the old report), clustered by tier;
4. validate every layer, failing the run when one cannot be read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiervault.functions.pricing import TIER_PRICES
from tiervault.operators.quality import validate_layers
from tiervault.operators.revenue import mrr_report
from tiervault.operators.scd2 import refresh_from_events
from tiervault.sources.storage import SnapshotStore
from tiervault.sources.tables import DIMENSION, REPORT
from tiervault.streaming.ingest import IngestPaths, run_ingest


@dataclass(frozen=True)
class PipelinePaths:
    """Folders of one deployment: the landing folder and the lake's working folders."""

    landing_dir: str
    lake_dir: str

    @property
    def ingest(self) -> IngestPaths:
        root = self.lake_dir.rstrip("/")
        return IngestPaths(
            landing_dir=self.landing_dir,
            raw_dir=f"{root}/bronze/tier_events",
            log_dir=f"{root}/bronze/ingested_files",
            checkpoint_dir=f"{root}/bronze/_checkpoint",
        )

    @property
    def dimension(self) -> str:
        return f"{self.lake_dir.rstrip('/')}/silver/user_profiles"

    @property
    def report(self) -> str:
        return f"{self.lake_dir.rstrip('/')}/gold/mrr_reporting"


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def run_pipeline(
    spark: SparkSession,
    paths: PipelinePaths,
    *,
    prior_raw: DataFrame | None = None,
    prior_log: DataFrame | None = None,
    report_date: dt.date | str | None = None,
    prices: Mapping[str, float] = TIER_PRICES,
) -> DataFrame:
    """Run ingest, refresh, report and validation; return the new report.

    ``prior_raw`` and ``prior_log`` are raw events and a committed-file log that predate
    the ingest folders (for example a table migrated from another system).
    """
    report_date = report_date or utc_today()

    appended = run_ingest(spark, paths.ingest, prior_log=prior_log)
    raw = appended if prior_raw is None else prior_raw.unionByName(appended)

    store = SnapshotStore(spark, paths.dimension, DIMENSION)
    store.write(refresh_from_events(store.read(), raw))

    reports = SnapshotStore(spark, paths.report, REPORT)
    report = mrr_report(store.read(), report_date, prices)
    reports.write(report.repartitionByRange("subscription_tier").sortWithinPartitions("subscription_tier"))

    validate_layers(
        spark,
        {
            "bronze": lambda: raw,
            "silver": lambda: store.read(),
            "gold": lambda: reports.read(),
        },
    )
    return reports.read()
