"""Plan shapes that keep the jobs fast at scale: pruned scans, partial aggregation, no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from tripyard.plans import landing_reports, yellow


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [
        landing_reports.run_busiest_hour_per_zone,
        landing_reports.run_zone_net_flow,
        yellow.run_monthly_yellow_revenue,
        yellow.run_yellow_weekday_hour_demand,
        yellow.run_yellow_tip_rate_by_payment,
    ],
)
def test_groups_are_reduced_before_the_shuffle(spark, sf_small, run):
    plan = _plan(run(spark, sf_small))
    # Partial aggregation below the exchange, and no window over raw rows.
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert plan.count("Aggregate") >= 2
    assert "Window" not in plan


def test_yellow_lines_are_parsed_in_one_pass(spark, sf_small):
    plan = _plan(yellow.run_monthly_yellow_revenue(spark, sf_small))
    assert plan.count("FileScan parquet") == 1


def test_zone_net_flow_scans_the_trips_once(spark, sf_small):
    plan = _plan(landing_reports.run_zone_net_flow(spark, sf_small))
    assert plan.count("FileScan parquet") == 1
