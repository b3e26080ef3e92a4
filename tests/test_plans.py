"""Physical plans: pushed filters, pruned columns, one scan, no joins in the rollups, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from winroll.plans import catalog


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


ROLLUPS = [
    catalog.combination_rollup,
    catalog.combination_rollup_left_closed,
    catalog.daily_combination_rollup,
    catalog.facet_rollup,
    catalog.facet_outer_join,
    catalog.join_key_coalesce,
    catalog.dominant_combination,
    catalog.combination_counts,
    catalog.facet_counts,
]


@pytest.mark.parametrize("query", ROLLUPS, ids=lambda q: q.__name__)
def test_rollups_scan_once_with_pushed_time_range_and_no_join(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "GreaterThanOrEqual(_ts," in text and re.search(r"LessThan(OrEqual)?\(_ts,", text)
    assert "Join" not in text
    assert "_class" not in text.split("ReadSchema:")[1].splitlines()[0]
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_rollup_reads_only_the_columns_it_needs(spark, sf001):
    text = plan_text(catalog.combination_rollup(spark, sf001))
    read_schema = text.split("ReadSchema:")[1].splitlines()[0]
    assert "_id" not in read_schema and "_class" not in read_schema


def test_validation_broadcasts_small_code_lists(spark, sf001):
    txns = spark.read.parquet(f"{sf001}/txn_docs.parquet")
    codes = spark.read.parquet(f"{sf001}/code_lists.parquet")
    text = plan_text(catalog.validation.validate_transactions(txns, codes))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_reconciliation_joins_on_outlet_and_bucket_without_a_cross_product(spark, sf001):
    text = plan_text(catalog.rollup_reconciliation(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def _jobs_of_run(spark, job, now) -> int:
    sc = spark.sparkContext
    group = f"run-{id(job)}-{now}"
    sc.setJobGroup(group, "one incremental run")
    try:
        job.run(spark, now)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_spark_jobs_per_run_do_not_grow_with_windows(spark, tmp_path):
    from datetime import timedelta

    from tests.jobs_support import T0, make_job, txn

    rows = [txn(T0 + timedelta(minutes=7 * k), f"o{k % 5}", "INR", "ECOM", "IN") for k in range(3000)]
    few = make_job(spark, tmp_path / "few", rows, checkpoint=T0)
    many = make_job(spark, tmp_path / "many", rows, checkpoint=T0)
    jobs_few = _jobs_of_run(spark, few, T0 + timedelta(hours=10, minutes=1))
    jobs_many = _jobs_of_run(spark, many, T0 + timedelta(hours=100, minutes=1))
    assert jobs_few == jobs_many


@pytest.mark.parametrize("query", [catalog.combination_rollup, catalog.facet_rollup], ids=lambda q: q.__name__)
def test_rows_are_counted_before_the_first_shuffle(spark, sf001, query):
    """A hot outlet is combined in every task before any shuffle: partial counts sit below the first exchange."""
    text = plan_text(query(spark, sf001))
    tree = text.split("\n\n")[0].splitlines()
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line]
    below_first = tree[exchanges[-1] + 1 :]
    assert any("HashAggregate" in line for line in below_first)
    assert "partial_count" in text
