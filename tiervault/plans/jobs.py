"""Jobs over a lake folder, each ``(spark, lake_dir) -> DataFrame``.

``lake_dir`` holds the tables described in :mod:`tiervault.sources.tables`. Jobs that must
persist a result (a snapshot, a quarantine table, a report) write it to a fresh folder under
the cluster's ``spark.checkpoint.dir`` and return what they read back, so the returned
DataFrame is the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiervault.operators import billing, conformed, cube, drops, events, history, landing, lifetime, quality, restatement, retraction, revenue, scd2, uploads, volume
from tiervault.operators.forecast import forecast_mrr
from tiervault.operators.propensity import upgrade_propensity_scores
from tiervault.plans.backfill import replay_daily_refreshes
from tiervault.plans.pipeline import utc_today
from tiervault.sources import storage
from tiervault.sources.clustered import write_clustered, write_two_way
from tiervault.sources.landing import export_jsonl, inferred_types, read_exported
from tiervault.sources.storage import SnapshotStore
from tiervault.sources.tables import DIMENSION, RAW_EVENTS, REPORT, REVENUE_CUBE, conform, read_table
from tiervault.streaming.dedup import stream_first_deliveries

# Default past day for the as-of jobs: the end of the third quarter of 2025.
DEFAULT_AS_OF = dt.date(2025, 9, 30)


def _raw(spark, lake_dir):
    return read_table(spark, lake_dir, "tier_events")


def _dim(spark, lake_dir):
    return read_table(spark, lake_dir, "user_profiles")


def _adopted_store(spark: SparkSession, lake_dir: str, name: str) -> SnapshotStore:
    """A snapshot store whose first version is the lake's current dimension."""
    store = SnapshotStore(spark, storage.scratch_dir(spark, name), DIMENSION)
    store.write(_dim(spark, lake_dir))
    return store


# Raw events -------------------------------------------------------------------------------


def latest_tier_per_user(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each user's latest valid raw event."""
    return events.latest_per_user(_raw(spark, lake_dir))


def bronze_invalid_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw rows that can never enter the dimension, written to a quarantine table."""
    path = storage.scratch_dir(spark, "quarantine") + "/tier_events_invalid"
    events.invalid_events(_raw(spark, lake_dir)).write.parquet(path)
    return spark.read.parquet(path)


def bronze_duplicate_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Event ids delivered more than once, with copy and file counts and whether copies agree."""
    return events.duplicate_events(_raw(spark, lake_dir))


def bronze_late_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Valid raw events ingested after a newer event of the same user, and how late they are."""
    return events.late_events(_raw(spark, lake_dir))


def latest_date_tier_conflicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users whose latest day names several tiers, with the tier the tie-break picks."""
    return events.latest_date_conflicts(_raw(spark, lake_dir))


def tier_value_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every tier spelling in the raw events, its rows and users, and its canonical tier."""
    return events.tier_value_profile(_raw(spark, lake_dir))


def daily_events_by_tier(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Valid raw events per day and tier: rows, distinct event ids and distinct users."""
    return events.daily_events_by_tier(_raw(spark, lake_dir))


def channel_mix_by_tier(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct valid events per tier and channel, and each channel's share of its tier."""
    return events.channel_mix_by_tier(_raw(spark, lake_dir))


def approx_distinct_users_by_tier(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sketch-estimated distinct users per tier text over valid raw events."""
    return events.approx_distinct_users_by_tier(_raw(spark, lake_dir))


def approx_ingest_lag_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 hours from event day to ingestion, per channel."""
    return events.approx_ingest_lag_quantiles(_raw(spark, lake_dir))


def bronze_clustered_copy(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The raw table rewritten into a new folder clustered by ``user_id``."""
    path = storage.scratch_dir(spark, "clustered") + "/tier_events"
    write_clustered(_raw(spark, lake_dir), path, "user_id")
    return spark.read.schema(RAW_EVENTS).parquet(path).select(*RAW_EVENTS.fieldNames())


def conformed_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every event once, with repaired tier and typed promotion fields, written to a table of its own."""
    path = storage.scratch_dir(spark, "conformed") + "/events"
    conformed.conformed_events(_raw(spark, lake_dir)).write.parquet(path)
    return spark.read.parquet(path)


def event_volume_shifts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Days on which a tier's daily number of events moved to a new level."""
    return volume.event_volume_shifts(_raw(spark, lake_dir))


def tier_at_event(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each valid event with the tier that the recorded history gives its user on that day."""
    return billing.tier_at_event(_raw(spark, lake_dir), _dim(spark, lake_dir))


def landing_jsonl_export(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw events exported as JSON Lines into a new landing folder, read back."""
    folder = storage.scratch_dir(spark, "export") + "/raw_json"
    export_jsonl(_raw(spark, lake_dir).where(F.col("event_id").isNotNull()), folder)
    return read_exported(spark, folder)


def stream_dedup_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The raw table streamed, keeping the first delivery of each event id."""
    work = storage.scratch_dir(spark, "dedup")
    return stream_first_deliveries(spark, f"{lake_dir}/tier_events.parquet", f"{work}/first", f"{work}/_checkpoint")


# Landing lines ---------------------------------------------------------------------------


def _lines(spark, lake_dir):
    return read_table(spark, lake_dir, "landing_lines")


def _committed(spark, lake_dir):
    return read_table(spark, lake_dir, "ingested_files")


def landing_malformed_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Malformed lines of pending files, written to a side table next to the raw table."""
    path = storage.scratch_dir(spark, "bronze") + "/_quarantine/landing_lines"
    landing.malformed_lines(_lines(spark, lake_dir), _committed(spark, lake_dir)).write.parquet(path)
    return spark.read.parquet(path)


def landing_file_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per landing file: line counts by kind, whether it is committed, and its arrival."""
    return landing.file_inventory(_lines(spark, lake_dir), _committed(spark, lake_dir))


def landing_schema_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Fields of landing objects outside the raw table's columns: lines, files, first arrival."""
    return landing.schema_drift(_lines(spark, lake_dir))


def landing_schema_inference(spark: SparkSession, lake_dir: str, location: str | None = None) -> DataFrame:
    """Field types inferred once and stored at ``location``, from where later runs read them.

    Without a location they go to a new folder of this run.
    """
    location = location or storage.scratch_dir(spark, "schema")
    return inferred_types(_lines(spark, lake_dir), location, landing.infer_field_types)


def skipped_upload_recovery(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Events lost because their file came back under a committed name, appended to the raw table.

    Lines without an event id go to a quarantine table beside it.
    """
    folder = storage.scratch_dir(spark, "recovered")
    parsed = uploads.skipped_lines(_lines(spark, lake_dir), _committed(spark, lake_dir))
    lost = parsed.where(F.col("event_id").isNull()).select("file_path", "line_no", F.col("text").alias("line"))
    lost.write.parquet(f"{folder}/_quarantine/skipped_lines")
    found = uploads.unseen_events(parsed, _raw(spark, lake_dir)).withColumnRenamed("file_path", "source_file")
    stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    storage.write_part(conform(found.withColumn("ingested_at", stamp), RAW_EVENTS), f"{folder}/tier_events", "recovered")
    return storage.read_parts(spark, f"{folder}/tier_events", RAW_EVENTS)


def landing_duplicate_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pending files that only repeat lines of a committed file, with that file."""
    lines = _lines(spark, lake_dir).unionByName(read_table(spark, lake_dir, "resent_lines"))
    return uploads.repeated_files(lines, _committed(spark, lake_dir), _raw(spark, lake_dir))


def file_retraction(spark: SparkSession, lake_dir: str, file_path: str | None = None) -> DataFrame:
    """The spells that change when one committed file is taken back (by default the largest).

    Writes the remaining raw events and the history built from them as new versions.
    """
    raw = _raw(spark, lake_dir)
    path = file_path or retraction.largest_file(_committed(spark, lake_dir))
    folder = storage.scratch_dir(spark, "retraction")
    kept = SnapshotStore(spark, f"{folder}/tier_events", RAW_EVENTS)
    kept.write(retraction.without_file(raw, path).select(*RAW_EVENTS.fieldNames()))
    rebuilt = SnapshotStore(spark, f"{folder}/user_profiles", DIMENSION)
    rebuilt.write(restatement.history_from_events(kept.read()))
    return retraction.changed_spells(raw, path, rebuilt.read())


# Dimension -------------------------------------------------------------------------------


def silver_initial_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """First dimension from the raw events, written as the first complete snapshot."""
    store = SnapshotStore(spark, storage.scratch_dir(spark, "silver"), DIMENSION)
    store.write(scd2.initial_load(_raw(spark, lake_dir)))
    return store.read()


def silver_scd2_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The lake's dimension refreshed from all raw events, written as a new snapshot."""
    store = _adopted_store(spark, lake_dir, "silver")
    store.write(scd2.refresh_from_events(store.read(), _raw(spark, lake_dir)))
    return store.read()


def silver_rerun_noop(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Two refreshes with the same raw events; the second changes nothing."""
    store = _adopted_store(spark, lake_dir, "silver")
    raw = _raw(spark, lake_dir)
    store.write(scd2.refresh_from_events(store.read(), raw))
    store.write(scd2.refresh_from_events(store.read(), raw))
    return store.read()


def silver_backfill_replay(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The dimension rebuilt from raw events alone, one refresh per ingest day."""
    return replay_daily_refreshes(spark, _raw(spark, lake_dir), storage.scratch_dir(spark, "backfill"))


def event_sourced_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The full tier history rebuilt from all raw events, written as a complete snapshot."""
    store = SnapshotStore(spark, storage.scratch_dir(spark, "event-history"), DIMENSION)
    store.write(restatement.history_from_events(_raw(spark, lake_dir)))
    return store.read()


def mrr_restatement(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Month-end revenue by the complete event history against the recorded dimension."""
    return restatement.mrr_restatement(event_sourced_history(spark, lake_dir), _dim(spark, lake_dir))


def corrected_mrr_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Revenue that the report misses or counts twice through misspelt tiers and padded ids."""
    return restatement.corrected_mrr(_dim(spark, lake_dir))


def trial_conversion(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per month of first trial, how many users took a paid tier later and how long they needed."""
    return history.trial_conversion(_dim(spark, lake_dir))


def scd2_changed_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Active spells whose tier differs from the user's latest valid raw event."""
    return scd2.changed_users(_dim(spark, lake_dir), events.latest_per_user(_raw(spark, lake_dir)))


def scd2_new_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users with a valid raw event and no row in the dimension yet."""
    return scd2.new_users(_dim(spark, lake_dir), events.latest_per_user(_raw(spark, lake_dir)))


def silver_orphan_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users whose history has no active spell, with their last spell."""
    return history.orphan_keys(_dim(spark, lake_dir))


def silver_interval_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Dimension rows breaking the type-2 laws, one row per failed check."""
    return history.interval_violations(_dim(spark, lake_dir))


def tier_as_of_date(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's tier on a past day (default 2025-09-30) from the history."""
    return history.tier_as_of(_dim(spark, lake_dir), as_of)


def mrr_as_of_date(spark: SparkSession, lake_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The revenue report recomputed for a past day (default 2025-09-30) from the history."""
    return revenue.mrr_as_of(_dim(spark, lake_dir), as_of)


def monthly_mrr_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Revenue by tier at every month end across the history."""
    return history.monthly_mrr_history(_dim(spark, lake_dir))


def tier_transition_matrix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Tier moves per month, counted from pairs of consecutive spells."""
    return history.tier_transition_matrix(_dim(spark, lake_dir))


def mrr_movements(spark: SparkSession, lake_dir: str) -> DataFrame:
    """New, expansion and contraction revenue per month from the history."""
    return history.mrr_movements(_dim(spark, lake_dir))


def tier_churn_by_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users lost without a next spell, and their revenue, per month and tier."""
    return history.tier_churn_by_month(_dim(spark, lake_dir))


def revenue_drop_segments(spark: SparkSession, lake_dir: str, month_end=None) -> DataFrame:
    """The fewest tier, channel and first-month segments that explain the revenue lost in a month."""
    return drops.revenue_drop_segments(_raw(spark, lake_dir), _dim(spark, lake_dir), month_end)


def cohort_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Share of each first-spell month's users who still hold a paid tier N months later."""
    return history.cohort_retention(_dim(spark, lake_dir))


def mrr_bridge_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Whether each month's revenue movements add up to the change in month-end revenue."""
    return history.mrr_bridge(_dim(spark, lake_dir))


def tier_survival_curve(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per tier, the share of spells that last longer than a number of days, open spells included."""
    return lifetime.survival_curve(_dim(spark, lake_dir))


def expected_lifetime_revenue(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What a subscriber of each tier will still pay, by the monthly moves between tiers."""
    return lifetime.expected_lifetime_revenue(_dim(spark, lake_dir))


def history_two_way_clustering(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The history rewritten so that lookups by user and by start date both skip most files."""
    path = storage.scratch_dir(spark, "two-way") + "/user_profiles"
    write_two_way(_dim(spark, lake_dir).select(*DIMENSION.fieldNames()), path, "user_id", "transaction_date")
    return spark.read.schema(DIMENSION).parquet(path)


def spell_duration_by_tier(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Closed spells per tier: count, mean and longest length in days."""
    return history.spell_duration_by_tier(_dim(spark, lake_dir))


def approx_spell_length_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 closed-spell lengths per tier."""
    return history.approx_spell_length_quantiles(_dim(spark, lake_dir))


def user_tier_timeline(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each user's spells numbered in time order, with their lengths."""
    return history.user_tier_timeline(_dim(spark, lake_dir))


def upgrade_propensity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Chance that each active subscriber moves to a higher-priced tier within 30 days."""
    return upgrade_propensity_scores(_dim(spark, lake_dir), _raw(spark, lake_dir))


def mrr_forecast(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Next months' revenue per tier, forecast from the monthly revenue history."""
    return forecast_mrr(history.monthly_mrr_history(_dim(spark, lake_dir)))


# Report ----------------------------------------------------------------------------------


def active_users_by_tier(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current subscribers per exact tier text."""
    return revenue.active_users_by_tier(_dim(spark, lake_dir))


def gold_mrr_report(spark: SparkSession, lake_dir: str, report_date=None) -> DataFrame:
    """The revenue report, published as the report table's new version, clustered by tier."""
    store = SnapshotStore(spark, storage.scratch_dir(spark, "gold") + "/mrr_reporting", REPORT)
    report = revenue.mrr_report(_dim(spark, lake_dir), report_date or utc_today())
    store.write(report.repartitionByRange("subscription_tier").sortWithinPartitions("subscription_tier"))
    return store.read()


def revenue_cube(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Subscribers and revenue by tier, channel and sign-up month with all subtotals, published as a new version."""
    store = SnapshotStore(spark, storage.scratch_dir(spark, "gold") + "/revenue_cube", REVENUE_CUBE)
    store.write(cube.revenue_cube(_raw(spark, lake_dir), _dim(spark, lake_dir)))
    return store.read()


def report_preview(spark: SparkSession, lake_dir: str, report_date=None) -> DataFrame:
    """The first twenty rows of today's revenue report in tier order."""
    return revenue.report_preview(revenue.mrr_report(_dim(spark, lake_dir), report_date or utc_today()))


# Checks ----------------------------------------------------------------------------------


def layer_validation_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Status and counts per layer; raises after building the report if a layer is unreadable."""
    return quality.validate_layers(
        spark,
        {
            "bronze": lambda: _raw(spark, lake_dir),
            "silver": lambda: _dim(spark, lake_dir),
            "gold": lambda: read_table(spark, lake_dir, "mrr_reporting"),
        },
    )


def check_layer_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count reconciliation across raw events, file log, dimension and report."""
    return quality.check_counts(
        _raw(spark, lake_dir), _committed(spark, lake_dir), _dim(spark, lake_dir), read_table(spark, lake_dir, "mrr_reporting")
    )


def check_schema_integrity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Schema match and column-rule violation counts per layer."""
    return quality.check_schema(_raw(spark, lake_dir), _dim(spark, lake_dir), read_table(spark, lake_dir, "mrr_reporting"))


def check_mrr_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Revenue recomputed from the dimension against the published report, per tier."""
    return quality.check_mrr(_dim(spark, lake_dir), read_table(spark, lake_dir, "mrr_reporting"))


def refreshed_mrr_report(spark: SparkSession, lake_dir: str, report_date=None) -> DataFrame:
    """Revenue report over the dimension refreshed from all raw events, without writing.

    The dimension refresh and the report in one plan: what the published report would say
    if the refresh ran now.
    """
    refreshed = scd2.refresh_from_events(_dim(spark, lake_dir), _raw(spark, lake_dir))
    return revenue.mrr_report(refreshed, report_date or utc_today())
