"""Physical plan checks: batch jobs stay in the JVM and never move a whole
table through one partition."""

import re

import pytest

from eventlens.plans import budgets, calls, checks, fares, readings, requests, teams, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_JOBS = [
    readings.window_stats, readings.bounded_watermark_labels, readings.marker_late_flags,
    readings.late_share_by_gateway, readings.running_key_totals_batch, readings.count_window_average_batch,
    readings.inactivity_counts_batch, readings.key_activity_sessions, readings.window_row_lists,
    readings.sliding_window_counts, readings.approx_value_quantiles, readings.session_value_stats,
    readings.watermark_delay_coverage, words.tokenize, words.word_totals, words.hourly_word_top10,
    words.running_word_count_batch, words.pattern_match_filter, fares.hourly_tip_sums_batch,
    fares.driver_tip_leaders, budgets.budget_split_proportional, budgets.budget_split_double_mean,
    budgets.claim_payouts, budgets.claim_calendar, teams.team_merge_conflicts, teams.merged_team_sizes,
    checks.check_route_fanout, checks.check_outcome_summary, checks.scene_check_health,
    requests.request_screen, calls.slow_call_report, calls.identifier_normalize,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plan_is_jvm_only_and_never_single_partition_over_data(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a small aggregated table (one row per time slice) may be
            # gathered; the node right below must be an aggregate.
            below = next(ln for ln in lines[i + 1:] if ln.strip())
            assert "HashAggregate" in below or "ObjectHashAggregate" in below, below


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(readings.window_stats(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"key:string", "value:int", "event_ms:bigint"} for s in schemas)
