"""Physical plan checks: no nested loops, no Python evaluation, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from crossledger import jobs

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")
PLAN_REPORTS = [
    name for name, fn in jobs.REPORTS.items()
    if name not in ("replenishment_status_refresh", "unposted_sales_on_log_arrival", "replenishment_status_snapshot",
                    "numbered_shortages")
]


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", PLAN_REPORTS)
def test_no_nested_loop_or_python_in_plan(spark, data_dir, name):
    plan = _plan(jobs.REPORTS[name](spark, str(data_dir / "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = jobs.stock_shortages(spark, str(data_dir / "sf0.001"), start="2025-01-01", end="2025-06-30")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status), IsNotNull(posting_date), EqualTo(status,0)" in plan
    assert "LessThanOrEqual(posting_date,2025-06-30T00:00)" in plan
    assert "ReadSchema: struct<item_no:string,location_code:string,entry_type:int,remaining_qty:decimal(18,5)>" in plan


def test_partition_count_does_not_change_results(spark, data_dir):
    from compare import diff_rows

    for name in ("transfer_status", "stock_shortages", "replenishment_create_errors"):
        before = jobs.REPORTS[name](spark, str(data_dir / "sf0.01")).collect()
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        try:
            after = jobs.REPORTS[name](spark, str(data_dir / "sf0.01")).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
        assert before and not diff_rows(before, after), name


def test_every_job_takes_session_and_folder():
    for name, fn in jobs.REPORTS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_shortage_rows_are_repartitioned_once_without_broadcasts(spark, data_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.stock_shortages(spark, str(data_dir / "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # In the formatted plan each exchange's arguments are listed once.
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "BroadcastNestedLoopJoin" not in plan


def test_stock_joins_the_ledger_without_a_shuffle_of_its_own(spark, data_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.reservation_ledger(spark, str(data_dir / "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "hashpartitioning(_lk0" not in plan and "hashpartitioning(_rk0" not in plan
    # The ledger is summed once, by the keys that the join uses.
    assert plan.count("hashpartitioning(item_no") == 1 and "hashpartitioning(_groupingexpression" not in plan


@pytest.mark.parametrize("name", ["replenishment_create_errors", "latest_replenishment_version", "replenishment_status"])
def test_top_one_choices_limit_groups_before_the_shuffle(spark, data_dir, name):
    assert "WindowGroupLimit" in _plan(jobs.REPORTS[name](spark, str(data_dir / "sf0.001")))


@pytest.mark.parametrize("name", ["transfer_posting_errors", "transfer_errors_any_key", "transfer_lifecycle"])
def test_errors_matched_by_any_key_read_the_log_once(spark, data_dir, name):
    assert _plan(jobs.REPORTS[name](spark, str(data_dir / "sf0.001"))).count("/integration_log.parquet") == 1
