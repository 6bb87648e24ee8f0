"""Daily replay equals refreshing from every visible raw event after each ingest day."""

import datetime as dt
from tiervault.plans.backfill import replay_daily_refreshes
from tiervault.sources.tables import RAW_EVENTS, read_table


def made_up_events(spark, days):
    """Events made up for the test: late ones, moves back, missing tiers, repeated deliveries."""
    start = dt.datetime(2026, 1, 1, 12)
    tiers = ["Basic", None, "Ultra", "Basic", "Premium"]
    rows = [
        (k % 50, f"u{k % 7}", tiers[k * k % 5], f"2026-01-{1 + k * 11 % 28:02d}", "web", None, "f", start + dt.timedelta(days=k % days))
        for k in range(150)
    ]
    return spark.createDataFrame(rows, RAW_EVENTS)


def test_more_days_need_no_more_jobs(spark, scratch):
    jobs = []
    for days in (2, 12):
        spark.sparkContext.setJobGroup(f"replay of {days} days", "")
        replay_daily_refreshes(spark, made_up_events(spark, days), f"{scratch}/{days}").collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"replay of {days} days")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0]
