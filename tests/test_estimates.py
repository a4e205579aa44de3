"""Test that approximate aggregations stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from erario.plans import estimates
from tests import brute_force
from tests.building import add_rows, load, make_raw_line, write_input_tables
from tests.comparing import rows


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Write input tables with more distinct values than any of the sketches can store exactly."""
    rng = random.Random(14)
    loads = [
        load(n, "expenses", month=f"{2021 + n % 2}-{1 + n // 2:02d}") for n in range(6)
    ]
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("varied"), export_loads=loads
    )

    def generate_line(load_id, line_no):
        item = rng.choice([rng.randrange(10**6), int(rng.paretovariate(0.4))])
        label = f"1 - N{rng.choice([0, rng.randrange(3000)])}"
        return make_raw_line(
            load_id, line_no, label, f"I{item}", str(int(rng.lognormvariate(9, 3)))
        )

    for load_id in range(6):
        add_rows(
            input_dir,
            "raw_expenses",
            [generate_line(load_id, n) for n in range(20_000)],
        )
    return input_dir


@pytest.fixture(params=["sample_dir", "odd_dir", "varied_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for line in brute_force.lines(data_dir):
        if line.amount is not None:
            groups[line.ledger, line.source_name].append(line.amount)
    actual = rows(estimates.approx_amount_quartiles(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(group)) for key, group in groups.items()
    )
    for ledger, name, n, *quantiles in actual:
        amounts = sorted(groups[ledger, name])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip([0.25, 0.5, 0.75, 0.99], quantiles):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank, f"{estimate} is not an amount of {name}"
            assert (
                min_rank - (0.002 * n + 1)
                <= probability * n
                <= max_rank + (0.002 * n + 1)
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    current_loads = brute_force.get_current_loads(data_dir)
    lines_by_period = defaultdict(list)
    for line in brute_force.lines(data_dir):
        if (line.ledger, line.load_id) in current_loads:
            month = current_loads[line.ledger, line.load_id]["fiscal_month"]
            for period in [
                ("month", month.year, month),
                ("year", month.year, None),
                ("all", None, None),
            ]:
                lines_by_period[(line.ledger, *period)].append(line)
    actual = rows(estimates.approx_distinct_items(spark, data_dir))
    assert Counter(row[:5] for row in actual) == Counter(
        (*key, len(lines)) for key, lines in lines_by_period.items()
    )
    for *period, _, item_estimate, source_estimate in actual:
        lines = lines_by_period[tuple(period)]
        assert item_estimate == pytest.approx(
            len({line.item for line in lines}), rel=0.05, abs=2
        )
        source_names = {line.source_name for line in lines} - {None}
        assert source_estimate == pytest.approx(len(source_names), rel=0.05, abs=2)


def test_includes_all_frequent_items_and_excludes_rare_items(spark, data_dir):
    item_counts = Counter(
        (line.ledger, line.item) for line in brute_force.lines(data_dir)
    )
    ledger_counts = Counter(ledger for ledger, _ in item_counts.elements())
    actual = rows(estimates.approx_frequent_items(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual)
    assert {
        key for key, n in item_counts.items() if n >= 0.002 * ledger_counts[key[0]]
    } <= {row[:2] for row in actual}
    for ledger, item, estimate, ledger_lines in actual:
        assert ledger_lines == ledger_counts[ledger]
        assert item_counts[ledger, item] >= 0.001 * ledger_lines
        assert abs(estimate - item_counts[ledger, item]) <= 0.001 * ledger_lines
