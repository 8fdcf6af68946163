"""Tests that expensive reports scan the fact table a bounded number of times."""

import pytest

from aislewise.operators import marts, quality, sketches
from aislewise.session import materialize
from aislewise.sources.tables import Tables
from tests.support import utc_time, data_dir, get_file_scans


def quality_report(facts):
    return quality.report(facts, utc_time("05-01 00:00:00")).figures()


@pytest.mark.parametrize(
    ("report", "most_scans"),
    [
        (marts.customer_profiles, 2),
        (marts.product_stats, 2),
        (marts.department_performance, 2),
        (marts.temporal_patterns, 1),
        (quality_report, 2),
        (sketches.approx_top_products, 1),
        (sketches.approx_customer_top_products, 1),
    ],
)
def test_fact_scan_count_is_bounded_including_materialized_steps(
    spark, as_if_huge, monkeypatch, report, most_scans
):
    step_dfs = []
    for module in (marts, quality):
        monkeypatch.setattr(
            module, "materialize", lambda df: step_dfs.append(df) or materialize(df)
        )
    step_dfs.append(report(Tables(spark, data_dir("sf0.001")).facts()))
    for step_df in step_dfs:
        step_df.collect()
    scan_paths = [
        scan.relation().location().rootPaths().toString()
        for step_df in step_dfs
        for scan in get_file_scans(step_df)
    ]
    assert 0 < sum("order_facts" in path for path in scan_paths) <= most_scans
