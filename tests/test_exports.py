"""Tests for parsing export files. All file contents, including malformed ones, are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from erario.functions import csv_text
from erario.functions.text import read_as_utf8
from erario.operators import exports
from erario.plans.exploration import encoding_audit, scan_exports_lossy
from erario.plans.steps import show_export_records
from erario.sources.tables import SCHEMAS
from tests import brute_force
from tests.building import EXPENSES_CSV, REVENUES_CSV, make_export_file, make_df
from tests.comparing import assert_same_rows, collect_ordered_rows, rows

HEADER = b"Fonte de Recursos,Receita,Arrecadado"


def make_revenue_files_df(spark, *contents):
    files = [
        make_export_file(file_id, "revenues", content)
        for file_id, content in enumerate(contents)
    ]
    return make_df(spark, files, SCHEMAS["export_files"])


def split(spark, texts):
    records_col = transform(
        csv_text.split_records(col("text")),
        lambda record: transform(csv_text.split_fields(record), csv_text.field_value),
    )
    df = make_df(spark, [(text,) for text in texts], "text string")
    return [records for (records,) in collect_ordered_rows(df.select(records_col))]


def test_csv_parsing_matches_stdlib_on_random_text(spark):
    rng = random.Random(3)
    tokens = ["a", "é", " ", "\\", "\x85", ",", ",", '"', '"', '""', "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(20_000)]
    assert split(spark, texts) == [brute_force.csv_records(text) for text in texts]


def test_lone_carriage_return_is_not_a_record_delimiter(spark):
    assert split(spark, ["a\rb,c\r\r\nd"]) == [[["a\rb", "c\r"], ["d"]]]


@pytest.mark.parametrize("count", [0, 2, 50_000])
def test_leading_records_match_prefix_of_full_split(spark, count):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices('a,"\r\n\n', k=rng.randrange(16))) for _ in range(5000)
    ]
    df = make_df(
        spark, [(text,) for text in [*texts, "a\r\n\n" * 60_000]], "text string"
    )
    expected = F.slice(csv_text.split_records(col("text")), 1, count)
    assert df.filter(csv_text.leading_records(col("text"), count) != expected).isEmpty()


def test_preview_sets_is_last_only_at_end_of_file(spark):
    files_df = make_revenue_files_df(
        spark, *[HEADER + b'\na,"b\nc",1' * count for count in (1, 2, 3, 9)]
    )
    preview_df = exports.parse_export_records(files_df, first=2)
    assert preview_df.count() == 7
    assert rows(preview_df.filter("is_last").select("file_id", "line_no")) == [
        (0, 1),
        (1, 2),
    ]


def test_large_fields_and_records_are_not_truncated(spark):
    quoted_records, wide_records = split(
        spark, ['"' + 'a"",\n' * 200_000 + '"', "x," * 100_000]
    )
    assert quoted_records == [['a",\n' * 200_000]]
    assert wide_records == [["x"] * 100_000 + [None]]


@pytest.mark.parametrize("books", ["larger_sample_dir", "odd_dir"])
def test_latin1_and_lossy_utf8_decoding_match_brute_force(spark, request, books):
    data_dir = request.getfixturevalue(books)
    latin1_df = show_export_records(spark, data_dir).drop("is_last")
    assert_same_rows(
        rows(latin1_df), brute_force.iter_export_records(data_dir, "latin-1")
    )
    assert_same_rows(
        rows(scan_exports_lossy(spark, data_dir)),
        brute_force.iter_export_records(data_dir, "utf-8"),
    )


@pytest.mark.parametrize("books", ["larger_sample_dir", "odd_dir", "empty_dir"])
def test_encoding_audit_matches_brute_force(spark, request, books):
    data_dir = request.getfixturevalue(books)
    file_ids_by_value = defaultdict(list)
    record_iters = [
        brute_force.iter_export_records(data_dir, encoding)
        for encoding in ("latin-1", "utf-8")
    ]
    for latin1, lossy in zip(*record_iters, strict=True):
        for column in ("source_label", "item", "amount_text"):
            if "�" in (getattr(lossy, column) or ""):
                file_ids_by_value[
                    lossy.ledger,
                    column,
                    getattr(latin1, column),
                    getattr(lossy, column),
                ].append(lossy.file_id)
    expected = [
        (*value, len(file_ids), len(set(file_ids)))
        for value, file_ids in file_ids_by_value.items()
    ]
    assert_same_rows(rows(encoding_audit(spark, data_dir)), expected)


def test_each_ill_formed_subpart_becomes_one_replacement_character(spark):
    rng = random.Random(4)
    boundary_bytes = (
        b"A,\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xed\xef\xf0\xf4\xf5\xff"
    )
    contents = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(20_000)
    ]
    df = make_df(spark, [(content,) for content in contents], "content binary")
    decoded = collect_ordered_rows(df.select(read_as_utf8(col("content"))))
    assert decoded == [(content.decode("utf-8", "replace"),) for content in contents]


def test_last_record_of_each_file_is_dropped_regardless_of_content(spark):
    files_df = make_revenue_files_df(
        spark,
        HEADER + b"\na,TOTAL,1\nb,NA,\nc,real,3\n\n",
        HEADER + b"\nd,only,4",
        HEADER,
    )
    lines_df = exports.parse_export_lines(files_df).select(
        "file_id", "line_no", "source_label", "item", "amount_text"
    )
    assert rows(lines_df) == [(0, 1, "a", "TOTAL", "1"), (0, 2, "b", "NA", None)]


def test_columns_resolve_to_first_matching_header(spark):
    files_df = make_revenue_files_df(
        spark, b'x,Arrecadado,"Receita",Fonte de Recursos,Receita\n0,1,2,3,4,5\n0,1'
    )
    records_df = exports.parse_export_records(files_df).select(
        "source_label", "item", "amount_text"
    )
    assert collect_ordered_rows(records_df) == [("3", "2", "1"), (None, None, "1")]


def test_rejected_files_report_missing_headers(spark):
    files_df = make_revenue_files_df(
        spark, REVENUES_CSV, EXPENSES_CSV, b"", b"\n\n" + HEADER
    )
    assert rows(
        exports.rejected_files(files_df).select("file_id", "missing_headers")
    ) == [
        (1, ["Receita", "Arrecadado"]),
        (2, ["Fonte de Recursos", "Receita", "Arrecadado"]),
    ]


def test_validation_reports_first_failed_check(spark):
    cases = {
        b"\r\n": ("ascii", "empty", None),
        b"\xff": ("latin1", "bad_header", None),
        HEADER: ("ascii", "no_records", 0),
        HEADER + b"\na\n,Total,1": ("ascii", "no_footer", 2),
        HEADER + "\né\n,TOTAL,1".encode(): ("utf8", "ragged", 2),
        REVENUES_CSV: ("ascii", "ok", 5),
    }
    report = rows(exports.validate_files(make_revenue_files_df(spark, *cases)))
    assert [row[1:] for row in report] == list(cases.values())


def test_only_columns_without_a_header_are_dropped(spark):
    files_df = make_revenue_files_df(
        spark, b'a,,b,\n1,2,"\xe7\n3",4\n5', b"", b"only a header"
    )
    assert collect_ordered_rows(exports.parse_named_columns(files_df)) == [
        (0, 1, ["a", "b"], ["1", "ç\n3"]),
        (0, 2, ["a", "b"], ["5", None]),
    ]
