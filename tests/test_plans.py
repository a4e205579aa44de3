"""Tests that the physical query plans scale to large inputs."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from erario import EXPENSES, cli
from erario.models import anomalies
from erario.operators.exports import parse_export_lines
from erario.operators.groups import with_group_aggregates
from erario.operators.repeats import deduplicate_lines
from erario.plans import (
    budgets,
    currency,
    current_ledger,
    etl,
    exploration,
    line_checks,
    reports,
)
from erario.plans.books import Books
from erario.plans.incremental import DayRange
from erario.sources.warehouse import Table, Warehouse
from erario.streaming import ingestion
from tests.building import add_rows, load, make_raw_line, write_input_tables
from tests.comparing import sort_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        count = sum(count_in_subtree(children.apply(i)) for i in range(children.size()))
        if node.nodeName() == "Exchange":
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture(autouse=True)
def whole_plans(configured):
    configured(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.fixture
def as_if_large(configured):
    """Simulate large inputs by disabling auto-broadcast and lowering the skew join thresholds."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


def test_jobs_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, sample_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    jobs = [
        job
        for job in cli.jobs().values()
        if "data_dir" in inspect.signature(job).parameters
        and job is not etl.build_zones_from_large_files
    ]
    with ThreadPoolExecutor(4) as pool:
        plans += list(
            pool.map(lambda job: get_executed_plan(job(spark, sample_dir)), jobs)
        )
    assert len(plans) > 2 * len(jobs) > 160
    for plan in plans:
        assert not re.search(
            "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
        )
        assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


def test_building_trusted_lines_requires_no_shuffle(spark, sample_dir):
    views = Books(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(parse_export_lines(views.export_files()))
    assert "Exchange" not in get_executed_plan(views.trusted(EXPENSES))


def test_downstream_filter_does_not_reparse_files_or_records(spark, sample_dir):
    lines_df = parse_export_lines(Books(spark, sample_dir).export_files())
    plan = get_executed_plan(lines_df.where("item <> '' AND source_label <> ''"))
    # Expect one regex split each for the file, its header and its records.
    assert plan.count("regexp_extract_all") == 3


@pytest.mark.parametrize(
    "job",
    [
        reports.top_sources_collected,
        reports.worst_margin_sources,
        reports.top_items_per_source,
        line_checks.reconcile_zones,
        line_checks.check_subtotals,
        currency.fx_quote_sensitivity,
        budgets.budget_rollup,
    ],
    ids=lambda job: job.__name__,
)
def test_each_raw_table_is_scanned_once_with_column_pruning(spark, sample_dir, job):
    plan = get_final_plan(job(spark, sample_dir))
    for table in ("raw_expenses", "raw_revenues"):
        (columns,) = re.findall(rf"FileScan .*{table}\.parquet.*ReadSchema: (.*)", plan)
        assert "loaded_at" not in columns


def test_date_range_filter_is_pushed_down(spark, sample_dir):
    day_range = DayRange(date(2023, 3, 10), date(2023, 3, 10))
    plan = get_executed_plan(day_range.loaded_rows(Books(spark, sample_dir).raw()))
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(loaded_at.*LessThan\(loaded_at",
                plan,
            )
        )
        == 2
    )


def test_group_aggregates_use_skew_join_for_hot_key(spark, as_if_large):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = spark.range(100_000, numPartitions=8).withColumn("key", key)
    assert "skew=true" in get_final_plan(
        with_group_aggregates(skewed_df, ["key"], F.count("*"))
    )


def test_lines_to_loads_join_splits_skewed_partition(spark, tmp_path, as_if_large):
    data_dir = write_input_tables(
        tmp_path, export_loads=[load(n, "expenses", unit_id=n) for n in range(50)]
    )
    for _ in range(4):
        lines = [
            make_raw_line(n if n < 50 else 0, n, "1 - A", "x", str(n))
            for n in range(5000)
        ]
        add_rows(data_dir, "raw_expenses", lines)
    assert "skew=true" in get_final_plan(
        Books(spark, data_dir).current_sums("source_name")
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.expense_item_pareto,
        reports.rank_all_sources,
        exploration.preview_trusted_tail,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_after_executor_loss(
    spark, sample_dir, many_partitions, job
):
    result_df = job(spark, sample_dir)
    expected = sort_rows(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sort_rows(result_df.collect()) == expected != []


@pytest.fixture
def writes(monkeypatch):
    """Capture the path, plan and options of every Parquet write."""
    captured = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path, *args, **kwargs):
        captured.append((path, get_executed_plan(writer._df), kwargs))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured


@pytest.fixture
def restated_dir(tmp_path):
    """Write 20 loads, each with an item and subtotal. The last restates the first a year later."""
    loads = [
        load(n, "expenses", unit_id=n, exported_at="2022-06-01") for n in range(19)
    ]
    loads.append(load(19, "expenses", unit_id=0, exported_at="2023-06-01"))
    items = list(enumerate(["OBRAS", "SUBTOTAL"], start=1))
    lines = [
        make_raw_line(n, line_no, "1 - A", item, "5")
        for n in range(20)
        for line_no, item in items
    ]
    return write_input_tables(tmp_path, export_loads=loads, raw_expenses=lines)


def test_anomaly_scoring_uses_single_hash_shuffle(spark, restated_dir, as_if_large):
    plan = get_executed_plan(anomalies.score_line_anomalies(spark, restated_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_upserted_lines_are_not_rebalanced_before_write(spark, restated_dir, writes):
    assert current_ledger.upsert_restated_exports(spark, restated_dir).count() == 19
    first_plan, second_plan = [
        plan for path, plan, _ in writes if "trusted/current_lines" in path
    ]
    assert "REBALANCE" not in first_plan + second_plan


def test_month_with_many_loads_is_written_by_multiple_tasks(
    spark, tmp_path, many_partitions
):
    lines = [make_raw_line(n * 50_000, 1, "1 - A", "x", "1") for n in range(10)]
    stored_df = ingestion.stream_trusted_lines(
        spark, write_input_tables(tmp_path, raw_expenses=lines * 2)
    )
    assert stored_df.count() == 10
    assert len(stored_df.inputFiles()) > 1


def test_upsert_does_not_shuffle_unchanged_rows(
    spark, output_root, as_if_large, monkeypatch
):
    table_spec = Table(
        "zone", "yearly", "Merged.", "id int, year int", "year", key=("id", "year")
    )
    table = Warehouse(spark, output_root).open(table_spec)
    df = spark.range(5000).withColumn("year", lit(2020))
    table.upsert(df)
    shuffled_row_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    table.upsert(df.where("id = 7"))
    assert table.read().count() == 5000
    assert 0 < sum(shuffled_row_counts) < 50


def test_quarantine_validates_lines_once_without_sorting(spark, odd_dir, writes):
    assert not line_checks.quarantine_bad_lines(spark, odd_dir).isEmpty()
    assert not any(
        "Sort" in plan or options.get("partitionBy") for _, plan, options in writes
    )
    assert sum("raw_expenses.parquet" in plan for _, plan, _ in writes) == 1


def test_deduplication_shuffles_only_pages_with_duplicates(spark, tmp_path):
    lines = [make_raw_line(n // 1000, n % 1000, "1 - A", "x", "1") for n in range(5000)]
    raw_df = Books(
        spark, write_input_tables(tmp_path, raw_expenses=lines + lines[:3])
    ).raw()
    deduplicated = deduplicate_lines(raw_df, page_lines=1).collect()
    assert sorted((row.load_id, row.line_no) for row in deduplicated) == [
        line[:2] for line in lines
    ]
    assert [(row.load_id, row.line_no) for row in deduplicated[:-3]] == [
        line[:2] for line in lines[3:]
    ]


def test_lines_to_loads_join_requires_no_sort(spark, restated_dir, as_if_large):
    plan = get_final_plan(budgets.budget_rollup(spark, restated_dir))
    assert not re.search(r"Sort \[.*load_id|SortMergeJoin", plan)


def test_sections_without_a_subtotal_are_not_shuffled(spark, restated_dir, as_if_large):
    lines = [make_raw_line(99, n, "1 - A", "x", "1") for n in range(5000)]
    add_rows(restated_dir, "raw_expenses", lines)
    assert (
        0 < count_shuffled_rows(line_checks.check_subtotals(spark, restated_dir)) < 200
    )


def test_tail_preview_does_not_sort_lines(spark, restated_dir, as_if_large):
    plan = get_final_plan(exploration.preview_trusted_tail(spark, restated_dir))
    assert not re.search(r"Sort \[.*line_no|SortMergeJoin", plan)
