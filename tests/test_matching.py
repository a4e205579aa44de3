"""Test fuzzy matching against a brute-force all-pairs comparison. All typos are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from erario.operators import matching
from erario.operators.matching import find_nearest_matches
from erario.operators.spelling import build_one_edit_edges
from erario.plans.master_data import group_item_spellings, suggest_source_matches
from tests import brute_force
from tests.brute_force import edit_distance
from tests.building import make_df
from tests.comparing import assert_same_rows, rows


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "A", "Ç", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def find_nearest_match(text: str, targets: dict[str, str], max_distance: int):
    candidates = [
        (edit_distance(text, target, max_distance), label)
        for label, target in targets.items()
    ]
    return min(
        (candidate for candidate in candidates if candidate[0] <= max_distance),
        default=None,
    )


@pytest.mark.parametrize("small_side", [1000, 20, 6])
def test_nearest_texts_match_brute_force(spark, small_side):
    rng = random.Random(10)

    def generate_names(count):
        words = [
            "".join(rng.choices("ABCDEÇ😀", k=rng.randrange(9))) for _ in range(count)
        ]
        return {
            rng.choice(["{}", "FUNDO {} DE OBRAS", "FUNDO DE OBRAS {}"]).format(word)
            for word in words
        }

    targets = {f"label {text}": text for text in generate_names(300)}
    probes = generate_names(150) | {
        add_typos(text, rng.randrange(6), rng) for text in sorted(targets.values())
    }
    actual_df = find_nearest_matches(
        make_df(
            spark,
            [("a", text) for text in probes] + [("b", "A")],
            "scope string, text string",
        ),
        make_df(
            spark,
            [("a", *pair) for pair in targets.items()],
            "scope string, label string, text string",
        ),
        3,
        small_side,
    )
    expected = {text: find_nearest_match(text, targets, 3) for text in probes}
    assert {match and match[0] for match in expected.values()} == {None, 0, 1, 2, 3}
    assert_same_rows(
        rows(actual_df),
        [("a", text, *match) for text, match in expected.items() if match],
    )


def test_dense_blocks_are_searched_at_smaller_edit_distance_first(spark, monkeypatch):
    rng = random.Random(16)
    targets = {
        text: text for text in (f"F{rng.randrange(3000):04d}" for _ in range(900))
    }
    probes = {f"F{rng.randrange(3000):04d}" for _ in range(400)} | {
        "FXY11",
        "FXYZ1",
        "WXYZQ",
    }
    distance_limits = []
    original_length_blocks = matching._length_blocks

    def record_distance_limit(*args):
        distance_limits.append(args[-1])
        return original_length_blocks(*args)

    monkeypatch.setattr(matching, "_length_blocks", record_distance_limit)
    actual_df = find_nearest_matches(
        make_df(spark, [("a", text) for text in probes], "scope string, text string"),
        make_df(
            spark,
            [("a", x, x) for x in targets],
            "scope string, label string, text string",
        ),
        3,
        small_side=30,
    )
    expected = {text: find_nearest_match(text, targets, 3) for text in probes}
    assert_same_rows(
        rows(actual_df),
        [("a", text, *match) for text, match in expected.items() if match],
    )
    assert distance_limits[:2] == [3, 2] and distance_limits[-1] == 3


def test_one_edit_edges_yield_same_components_as_all_pairs(spark):
    rng = random.Random(11)
    originals = [
        "".join(rng.choices("ABÇ😀", k=length)) for length in [*range(40), 300, 3000]
    ]
    texts = sorted(
        {
            add_typos(text, rng.randrange(4), rng)
            for text in originals
            for _ in range(12)
        }
    )
    node_rows = [(node, "", text) for node, text in enumerate(texts)]
    edges = rows(
        build_one_edit_edges(
            make_df(spark, node_rows, "node bigint, family string, text string")
        )
    )
    nodes = range(len(texts))
    one_edit_pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if edit_distance(texts[a], texts[b], 1) <= 1
    ]
    assert {(b, a) for a, b in edges} <= set(one_edit_pairs)
    assert brute_force.find_connected_components(
        nodes, edges
    ) == brute_force.find_connected_components(nodes, one_edit_pairs)


@pytest.mark.parametrize("books", ["larger_sample_dir", "odd_dir", "empty_dir"])
def test_suggestions_match_brute_force(spark, request, books):
    data_dir = request.getfixturevalue(books)
    names_by_ledger = {"expenses": {}, "revenues": {}}
    for line in brute_force.lines(data_dir):
        if line.source_name:
            names_by_ledger[line.ledger][line.source_name] = line.source_name.upper()
    expected = [
        (
            ledger,
            name,
            *reversed(
                find_nearest_match(normalized, names_by_ledger[other_ledger], 3)
                or (None, None)
            ),
        )
        for ledger, other_ledger in [("expenses", "revenues"), ("revenues", "expenses")]
        for name, normalized in names_by_ledger[ledger].items()
        if name not in names_by_ledger[other_ledger]
    ]
    assert_same_rows(rows(suggest_source_matches(spark, data_dir)), expected)


@pytest.mark.parametrize("books", ["sample_dir", "odd_dir", "empty_dir"])
def test_spelling_groups_match_brute_force(spark, request, books):
    data_dir = request.getfixturevalue(books)
    counts = Counter(
        line.item for line in brute_force.lines(data_dir) if line.ledger == "expenses"
    )
    normalized = {item: re.sub(" +", " ", item.upper().strip(" ")) for item in counts}
    digits = {item: re.sub("[^0-9]", "", item) for item in counts}
    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if digits[a] == digits[b]
        and edit_distance(normalized[a], normalized[b], 1) <= 1
    ]
    expected = [
        (
            item,
            counts[item],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for item, group in brute_force.find_connected_components(counts, edges).items()
    ]
    assert_same_rows(rows(group_item_spellings(spark, data_dir)), expected)


def test_short_texts_match_correctly_with_bounded_candidate_count(spark, monkeypatch):
    rng = random.Random(11)
    original_compare = matching._compare
    candidate_counts = []

    def record_candidate_count(entries, limit):
        pairs_df = entries.filter("is_target").join(
            entries.filter("NOT is_target"), matching._BLOCK_KEY
        )
        candidate_counts.append(pairs_df.count())
        return original_compare(entries, limit)

    monkeypatch.setattr(matching, "_compare", record_candidate_count)
    codes = [
        "".join(letters) for letters in product("ABCDEFGHIJKLMNOPQRSÇ😀", repeat=3)
    ]
    for sample_size in (800, 200):
        probes = [*rng.sample(codes, sample_size), "ZZZ", "ZZABC", "ZZZZZZ", "AZ"]
        targets = {
            f"label {text[::-1]}": text for text in rng.sample(codes, sample_size)
        }
        target_rows = [("a", *pair) for pair in targets.items()]
        actual_df = find_nearest_matches(
            make_df(
                spark, [("a", text) for text in probes], "scope string, text string"
            ),
            make_df(spark, target_rows, "scope string, label string, text string"),
            3,
        )
        assert candidate_counts[-1] <= 21 * sample_size
    expected = {text: find_nearest_match(text, targets, 3) for text in probes}
    assert_same_rows(
        rows(actual_df),
        [("a", text, *match) for text, match in expected.items() if match],
    )
