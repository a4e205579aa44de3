"""Tests that the models beat their baselines on holdout data without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from erario.models import anomalies, peer_groups, revenue_forecast, source_prediction
from erario.sources.tables import SCHEMAS
from erario.sources.warehouse import Warehouse
from tests import brute_force
from tests.building import (
    make_df,
    parse_utc_timestamp,
    load,
    make_raw_line,
    make_raw_lines,
    write_input_tables,
)
from tests.comparing import assert_same_rows, rows

HOLDOUT_START = parse_utc_timestamp("2023-07-01")
QUARTER_MONTHS = [date(2023, month, 1) for month in (10, 11, 12)]


def copy_dataset_with_changes(data_dir, folder, table_name, get_overrides):
    """Copy the dataset to ``folder``, applying ``get_overrides`` to each row of one table."""
    tables = {table: brute_force.table(data_dir, table) for table in SCHEMAS}
    tables[table_name] = [{**row, **get_overrides(row)} for row in tables[table_name]]
    return write_input_tables(
        folder,
        **{
            name: [tuple(row.values()) for row in table]
            for name, table in tables.items()
        },
    )


def get_most_frequent_source(counts: Counter):
    return min(counts, key=lambda source: (-counts[source], source))


@pytest.mark.parametrize("books", ["sample_dir", "larger_sample_dir", "odd_dir"])
def test_source_prediction_accuracy_against_most_frequent_baseline(
    spark, request, books, output_root
):
    data_dir = request.getfixturevalue(books)
    lines = {line for line in brute_force.lines(data_dir) if line.ledger == "expenses"}
    training = {
        line
        for line in lines
        if line.source_name is not None and line.loaded_at < HOLDOUT_START
    }
    source_counts = Counter(line.source_id for line in training)
    counts_by_item = defaultdict(Counter)
    for line in training:
        counts_by_item[line.item][line.source_id] += 1

    predictions = rows(
        source_prediction.predict_missing_sources(
            spark, data_dir, output_root=output_root
        )
    )
    assert_same_rows(
        [row[:3] for row in predictions],
        [
            (
                line.load_id,
                line.line_no,
                None if line.source_name is None else line.source_id,
            )
            for line in lines - training
        ],
    )
    assert {row[3] for row in predictions} <= set(source_counts)
    holdout = [line for line in lines - training if line.source_name is not None]
    baseline = np.mean(
        [
            get_most_frequent_source(counts_by_item.get(line.item, source_counts))
            == line.source_id
            for line in holdout
        ]
    )
    accuracy = np.mean(
        [
            actual == predicted
            for *_, actual, predicted in predictions
            if actual is not None
        ]
    )
    assert accuracy >= baseline * (0.9 if books == "odd_dir" else 1)
    metrics_df = Warehouse(spark, output_root).read(
        source_prediction.PREDICTION_ACCURACY
    )
    assert_same_rows(
        rows(metrics_df), [(len(holdout), float(accuracy), float(baseline))]
    )


def test_holdout_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    def relabel_holdout(row):
        return (
            {"source_label": "999 - OUTRA"} if row["loaded_at"] >= HOLDOUT_START else {}
        )

    relabelled_dir = copy_dataset_with_changes(
        sample_dir, tmp_path, "raw_expenses", relabel_holdout
    )
    original_df, relabelled_df = (
        source_prediction.predict_missing_sources(spark, data_dir)
        for data_dir in (sample_dir, relabelled_dir)
    )
    assert rows(original_df.drop("actual_id")) == rows(relabelled_df.drop("actual_id"))


def test_prediction_is_null_without_training_data(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        raw_expenses=make_raw_lines(("1 - A", "x", "1"), loaded_at="2023-07-01"),
    )
    assert rows(source_prediction.predict_missing_sources(spark, data_dir)) == [
        (1, 1, "1", None)
    ]


@pytest.mark.parametrize(
    "books", ["sample_dir", "larger_sample_dir", "odd_dir", "empty_dir"]
)
def test_forecast_matches_or_beats_trailing_12_month_mean(
    spark, request, books, output_root
):
    data_dir = request.getfixturevalue(books)
    current_loads = brute_force.get_current_loads(data_dir)
    revenue = defaultdict(Counter)
    for line in brute_force.lines(data_dir):
        report = current_loads.get((line.ledger, line.load_id))
        if report and line.ledger == "revenues" and line.source_name is not None:
            revenue[line.source_name][report["fiscal_month"]] += line.amount or 0
    expected = []
    for name, monthly_totals in revenue.items():
        trailing_total = sum(
            value
            for month, value in monthly_totals.items()
            if date(2022, 10, 1) <= month < QUARTER_MONTHS[0]
        )
        if min(monthly_totals) < QUARTER_MONTHS[0]:
            expected += [
                (name, month, monthly_totals[month], float(trailing_total) / 12)
                for month in QUARTER_MONTHS
            ]

    forecasts = rows(
        revenue_forecast.forecast_source_revenue(
            spark, data_dir, output_root=output_root
        )
    )
    assert_same_rows([row[:4] for row in forecasts], expected)
    error = sum(
        abs(forecast - float(actual)) for _, _, actual, _, forecast in forecasts
    )
    baseline_error = sum(
        abs(baseline - float(actual)) for _, _, actual, baseline, _ in forecasts
    )
    assert math.isfinite(error) and error <= baseline_error
    metrics_df = (
        Warehouse(spark, output_root).read(revenue_forecast.FORECAST_ERRORS).fillna(0)
    )
    assert_same_rows(
        rows(metrics_df), [(len(forecasts), float(error), float(baseline_error))]
    )


def test_holdout_amounts_do_not_affect_forecast(spark, sample_dir, tmp_path):
    loads = brute_force.table(sample_dir, "export_loads")
    holdout_ids = {
        row["load_id"] for row in loads if row["fiscal_month"] >= QUARTER_MONTHS[0]
    }

    def inflate_holdout(row):
        return (
            {"amount_text": "123.456.789,00"} if row["load_id"] in holdout_ids else {}
        )

    inflated_dir = copy_dataset_with_changes(
        sample_dir, tmp_path, "raw_revenues", inflate_holdout
    )
    original_df, inflated_df = (
        revenue_forecast.forecast_source_revenue(spark, data_dir)
        for data_dir in (sample_dir, inflated_dir)
    )
    assert rows(original_df.drop("collected")) == rows(inflated_df.drop("collected"))


def assert_valid_peer_groups(spark, data_dir):
    current_loads = brute_force.get_current_loads(data_dir)
    spending = defaultdict(Counter)
    for line in brute_force.lines(data_dir):
        report = current_loads.get((line.ledger, line.load_id))
        if report and line.ledger == "expenses" and (line.amount or 0) > 0:
            spending[report["unit_id"]][line.source_id] += line.amount
    units_per_source = Counter(
        source
        for sources in spending.values()
        for source in sources
        if source is not None
    )
    common_sources = [
        source
        for source, count in units_per_source.items()
        if 10 * count >= len(spending)
    ]
    profiles = {}
    for unit, sources in spending.items():
        amounts = [sources[source] for source in common_sources]
        profiles[unit] = tuple(
            float(amount / sources.total())
            for amount in [*amounts, sources.total() - sum(amounts)]
        )

    assignments = rows(peer_groups.cluster_units_by_funding(spark, data_dir))
    assert [row[:2] for row in assignments] == sorted(
        (unit, sources.total()) for unit, sources in spending.items()
    )
    members = defaultdict(list)
    for unit, _, cluster, _ in assignments:
        members[cluster].append(unit)
    assert len(members) == min(6, len(set(profiles.values())))
    assert all(cluster == min(units) for cluster, units in members.items())
    centroids = {
        cluster: np.mean([profiles[unit] for unit in units], axis=0)
        for cluster, units in members.items()
    }
    misplaced_count = 0
    for unit, _, cluster, distance in assignments:
        assert distance == pytest.approx(
            math.dist(profiles[unit], centroids[cluster]), abs=1e-9
        )
        misplaced_count += any(
            math.dist(profiles[unit], centroid) < distance - 1e-9
            for centroid in centroids.values()
        )
    assert misplaced_count <= peer_groups.MISPLACED_SHARE * len(assignments)


@pytest.mark.parametrize(
    "books", ["sample_dir", "larger_sample_dir", "odd_dir", "empty_dir"]
)
def test_peer_groups_are_a_k_means_solution(spark, request, books):
    assert_valid_peer_groups(spark, request.getfixturevalue(books))


@pytest.mark.parametrize("distinct_profiles", [1, 3, 9])
def test_peer_groups_handle_nearly_identical_units(spark, tmp_path, distinct_profiles):
    lines = []
    for unit in range(60):
        source_b_weight = 10 ** min(unit, distinct_profiles - 1)
        lines += make_raw_lines(
            ("1 - A", "x", f"{(unit + 1) * 10**9}"),
            ("2 - B", "x", f"{(unit + 1) * source_b_weight}"),
            load_id=unit,
        )
    loads = [load(unit, "expenses", unit_id=unit) for unit in range(60)]
    assert_valid_peer_groups(
        spark, write_input_tables(tmp_path, raw_expenses=lines, export_loads=loads)
    )


def test_missing_clusters_are_seeded_from_farthest_units(spark):
    shares = [0.0, 0.1, 0.5, 0.52, 0.9, 1.0]
    units = [
        (unit, Decimal(1), [share, 1 - share]) for unit, share in enumerate(shares)
    ]
    schema = "unit_id bigint, total_spent decimal(30,2), profile array<double>"
    clusters_df = peer_groups.refine_clusters(
        make_df(spark, units, schema), [[0.5, 0.5]], wanted=3
    )
    assert rows(clusters_df.select("unit_id", "cluster_id")) == list(
        enumerate([0, 0, 2, 2, 4, 4])
    )


@pytest.mark.parametrize("centres", [[[0.5]], [[0.0], [0.1]]])
def test_missing_or_unconverged_clusters_raise(spark, monkeypatch, centres):
    monkeypatch.setattr(peer_groups, "MAX_PASSES", 1)
    units = [
        (unit, Decimal(1), [share]) for unit, share in enumerate([0.0, 0.1, 0.9, 1.0])
    ]
    schema = "unit_id bigint, total_spent decimal(30,2), profile array<double>"
    with pytest.raises(peer_groups.ClusterConvergenceError):
        peer_groups.refine_clusters(make_df(spark, units, schema), centres, wanted=2)


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = random.Random(15)
    loads, lines = [], []
    for load_id in range(120):
        unit, month = divmod(load_id, 12)
        loads.append(
            load(load_id, "expenses", unit_id=unit, month=f"2022-{month + 1:02d}")
        )
        for n in range(30):
            category = n % 6
            amount = (
                100
                * 3**unit
                * 4**category
                * (10 if month == 11 else 1)
                * rng.uniform(0.8, 1.25)
            )
            lines.append(
                make_raw_line(
                    load_id,
                    n,
                    f"{category} - FONTE",
                    f"ITEM {category}",
                    str(round(amount)),
                )
            )
    injected = {
        101: ("0 - FONTE", "ITEM 0", "1000", "size"),
        102: ("5 - FONTE", "ITEM 5", "1000", "size"),
        103: ("0 - FONTE", "ITEM 0", "-100", "sign"),
        104: ("9 - FONTE", "ITEM 2", "1600", "pairing"),
    }
    lines += [
        make_raw_line(0, line_no, *line[:3]) for line_no, line in injected.items()
    ]
    scored_df = anomalies.score_line_anomalies(
        spark, write_input_tables(tmp_path, raw_expenses=lines, export_loads=loads)
    )
    top_df = scored_df.orderBy("anomaly_score", ascending=False).limit(len(injected))
    assert rows(top_df.select("line_no", "main_reason")) == [
        (n, line[3]) for n, line in injected.items()
    ]


@pytest.mark.parametrize("books", ["sample_dir", "odd_dir", "empty_dir"])
def test_every_line_gets_one_finite_score(spark, request, books):
    data_dir = request.getfixturevalue(books)
    scored_df = anomalies.score_line_anomalies(spark, data_dir)
    actual = rows(scored_df.select("ledger", "load_id", "line_no", "anomaly_score"))
    assert [row[:3] for row in actual] == sorted(
        {line[:3] for line in brute_force.lines(data_dir)}
    )
    assert all(math.isfinite(score) and score >= 0 for *_, score in actual)
