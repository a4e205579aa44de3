"""Tests for ingesting files from disk, whole or split into parts. File contents are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest

from erario import EXPENSES, LEDGERS
from erario.plans import current_ledger, etl, zone_builds
from erario.plans.books import Books
from erario.sources import zones
from erario.sources.csv_files import read_in_parts
from erario.sources.plain_files import list_plain_files
from erario.sources.warehouse import Warehouse
from tests import brute_force
from tests.building import EXPENSES_CSV, REVENUES_CSV, write_input_tables
from tests.comparing import rows


def write_input_files(tmp_path, files):
    for name, content in files.items():
        path = tmp_path / "delivered" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "delivered")


def test_lands_all_files_regardless_of_name_or_size(spark, tmp_path):
    names = [
        "_first.csv",
        ".hidden",
        "a b [1] 50%.csv.gz",
        "ação: 1.csv",
        "2023/a.csv",
        "2024/a.csv",
    ]
    files = {f"expenses/{name}": b"x" * size for size, name in enumerate(names)}
    landed_df = zone_builds.land_export_files(spark, write_input_files(tmp_path, files))
    assert rows(landed_df.select("size_bytes", "file_name")) == [
        (size, name.rpartition("/")[2]) for size, name in enumerate(names)
    ]


def test_upsert_requires_report_key_in_file_path(spark, tmp_path, output_root):
    def upsert(input_dir):
        current_ledger.upsert_files(
            warehouse, Books(spark, input_dir).export_files(), Decimal(1)
        )

    warehouse = Warehouse(spark, output_root)
    files = {
        f"expenses/unit_id=7/fiscal_month=2024-0{n}/a.csv": EXPENSES_CSV for n in (1, 2)
    }
    upsert(write_input_files(tmp_path, files))
    with pytest.raises(ValueError, match="1 files belong to no report"):
        upsert(write_input_files(tmp_path, {"expenses/b.csv": EXPENSES_CSV}))
    counts_df = (
        warehouse.read(current_ledger.CURRENT_LINES)
        .groupBy("unit_id", "fiscal_month")
        .count()
    )
    assert rows(counts_df) == [(7, date(2024, 1, 1), 4), (7, date(2024, 2, 1), 4)]


def test_rejects_duplicate_file_ids(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path, {"expenses/file_id=1.csv": b"", "revenues/file_id=1.csv": b""}
    )
    with pytest.raises(ValueError, match="2 files have the id 1"):
        list_plain_files(spark, input_dir)


@pytest.mark.parametrize("part_bytes", [1, 7])
def test_files_are_split_on_record_boundaries(spark, tmp_path, part_bytes):
    rng = random.Random(part_bytes)
    tokens = ["a", "é", ",", ",", '"', '"', '""', "\n", "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(50))) for _ in range(300)]
    files = {
        f"expenses/file_id={n}": text.encode("latin-1") for n, text in enumerate(texts)
    }
    parts_df = read_in_parts(
        list_plain_files(spark, write_input_files(tmp_path, files)), part_bytes
    )
    actual = rows(parts_df.select("file_id", "part_offset", "file_bytes"))
    assert len(actual) > 2 * len(texts)
    for file_id, text in enumerate(texts):
        parts = [
            content.decode("latin-1")
            for part_file_id, _, content in actual
            if part_file_id == file_id
        ]
        assert parts and "".join(parts) == text
        assert sum(map(brute_force.csv_records, parts), []) == brute_force.csv_records(
            text
        )


def test_split_and_whole_files_produce_identical_zones(spark, tmp_path):
    reordered_csv = (
        b'Liquidado,Fonte de Recursos,Despesa\r\n"1,00",001 - TESOURO,"a\n'
        + b"b,c\n" * 9
    )
    files = {
        "expenses/file_id=1.csv": EXPENSES_CSV,
        "expenses/file_id=2.csv": b"\n" * 40
        + reordered_csv
        + b'"\r\n"1,00",,Soma'
        + b"\n" * 40,
        "expenses/file_id=3.csv": REVENUES_CSV,
        "revenues/file_id=4.csv": REVENUES_CSV,
        "revenues/file_id=5.csv": b"",
    }
    input_dir = write_input_files(tmp_path, files)
    rates_dir = write_input_tables(tmp_path)
    whole_warehouse, split_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("whole", "parted")
    )
    etl.run_budget_etl(
        spark, input_dir, output_root=whole_warehouse.root.path, rate=Decimal("5.1945")
    )
    etl.build_zones_from_large_files(
        spark,
        input_dir,
        output_root=split_warehouse.root.path,
        rates_dir=rates_dir,
        part_bytes=16,
        retry_delay=0,
    )
    ledger_zones = (zones.raw, zones.rejected_files, zones.trusted)
    for table in [
        zones.CONSOLIDATED,
        *(zone(ledger) for zone in ledger_zones for ledger in LEDGERS),
    ]:
        assert (
            rows(split_warehouse.read(table)) == rows(whole_warehouse.read(table)) != []
        )
    assert split_warehouse.read(zones.landed_parts(EXPENSES)).count() > 12
    assert rows(
        etl.account_for_files(spark, split_warehouse.root.path).drop(
            "ledger", "size_bytes"
        )
    ) == [
        (1, True, 5, 4, Decimal("6274.96"), Decimal("6285.35")),
        (2, True, 1, 1, Decimal("5.19"), Decimal("5.19")),
        (3, False, 0, 0, 0, 0),
        (4, True, 4, 4, Decimal("10908.50"), Decimal("10908.50")),
        (5, False, 0, 0, 0, 0),
    ]
