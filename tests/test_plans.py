"""Physical plans keep filters at the scan, prune columns and combine aggregates map-side."""

from tests.conftest import lake
from tiervault.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_pushes_the_active_filter_and_prunes_columns(spark):
    p = plan(jobs.active_users_by_tier(spark, lake("sf0.001")))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)]" in p
    assert "ReadSchema: struct<user_id:string,subscription_tier:string,is_active:boolean>" in p


def test_latest_event_aggregates_before_the_shuffle(spark):
    p = plan(jobs.latest_tier_per_user(spark, lake("sf0.001")))
    assert "partial_max" in p
    assert "ReadSchema: struct<event_id:bigint,user_id:string,subscription_tier:string,transaction_date:string>" in p
    assert "PushedFilters: [IsNotNull(user_id)" in p


def test_refresh_does_not_broadcast_unbounded_sides_by_hint(spark):
    p = plan(jobs.refreshed_mrr_report(spark, lake("sf0.001")))
    assert "BroadcastHint" not in p


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from tiervault.__main__ import job_names, main

    assert "gold_mrr_report" in job_names() and "utc_today" not in job_names()
    assert main(["mrr_as_of_date", lake("sf0.001"), "--show", "3"]) == 0
    assert "report_date" in capsys.readouterr().out


def test_no_job_plans_a_cross_product(spark):
    from tiervault.__main__ import job_names

    for name in job_names():
        p = plan(getattr(jobs, name)(spark, lake("sf0.001")))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, name
