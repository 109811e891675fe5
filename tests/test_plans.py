"""Physical plans: no Python in the hot path, and nothing funnels the data
through one task except the bounded per-bucket summaries."""

import os

import pytest

from rangecover.plans import change_reports, coverage_reports, traffic_reports

QUERIES = {
    "exclusive_ranges": coverage_reports.exclusive_ranges_of_store,
    "coverage_transitions": coverage_reports.coverage_transitions_of_store,
    "covered_blocks": coverage_reports.covered_blocks_of_store,
    "overlap_partner_counts": coverage_reports.overlap_partner_counts_of_store,
    "overlap_clusters": coverage_reports.overlap_clusters_of_store,
    "exclusive_ranges_per_list": coverage_reports.exclusive_ranges_per_list,
    "hits_per_list": traffic_reports.hits_per_list,
    "hit_coverage_depth": traffic_reports.hit_coverage_depth,
    "apply_range_changes": change_reports.apply_range_changes,
    "orphan_changes": change_reports.orphan_changes,
}


def _final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, data_dir, name):
    plan = _final_plan(QUERIES[name](spark, os.path.join(data_dir, "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i : i + 4])
            assert "_scan_" in below, below
