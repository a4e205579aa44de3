"""Tests for the ingestion quality gate and for querying and publishing zone tables."""

from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import lit

from erario import EXPENSES
from erario.plans import etl, publishing, release
from erario.sources import zones
from erario.sources.warehouse import Warehouse
from tests.building import (
    EXPENSES_CSV,
    REVENUES_CSV,
    make_export_file,
    write_input_tables,
)
from tests.comparing import rows


@pytest.fixture
def run_at(spark, tmp_path, output_root):
    files = [
        make_export_file(1, "expenses", EXPENSES_CSV),
        make_export_file(2, "revenues", REVENUES_CSV),
    ]
    data_dir = write_input_tables(tmp_path, export_files=files)
    return lambda rate: etl.run_budget_etl(
        spark, data_dir, output_root=output_root, rate=rate
    )


def test_answers_use_stored_refined_table_without_writing(spark, run_at, output_root):
    with pytest.raises(FileNotFoundError):
        publishing.answer_stored_questions(spark, output_root)
    modified_df = run_at(Decimal(1)).withColumn("total_spent", lit(7))
    Warehouse(spark, output_root).replace(zones.CONSOLIDATED, modified_df)
    paths_before = set(Path(output_root).rglob("*"))
    assert rows(
        publishing.answer_stored_questions(spark, output_root).filter(
            "question IN (2, 8)"
        )
    ) == [
        (2, "FUNDO - SUPERAVIT", 7, 1),
        (2, "TESOURO", 7, 1),
        (8, "AVULSA", -2, 3),
        (8, "FUNDO - SUPERAVIT", 200, 2),
        (8, "TESOURO", 505, 1),
    ]
    assert set(Path(output_root).rglob("*")) == paths_before


def test_clients_read_last_successfully_published_data(spark, run_at, output_root):
    published_path = f"{output_root}/open/consolidated"
    for rate in (1, 2):
        run_at(Decimal(rate))
        publishing.publish_zones(spark, output_root)
    expected = [
        ("001", "TESOURO", 2020, Decimal("4000.02")),
        ("002", "FUNDO - SUPERAVIT", 400, 200),
    ]
    assert (
        duckdb.sql(f"FROM '{published_path}/*.parquet' ORDER BY ALL").fetchall()
        == expected
    )

    # Corrupt a stored file so that the next publish fails.
    Path(run_at(Decimal(3)).inputFiles()[0].removeprefix("file://")).write_bytes(
        b"damaged"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publishing.publish_zones(spark, output_root)
    assert rows(spark.read.parquet(published_path)) == expected


def test_quality_gate_releases_only_latest_valid_file_per_report(
    spark, tmp_path, output_root
):
    contents = [
        EXPENSES_CSV,
        EXPENSES_CSV,
        EXPENSES_CSV.replace(b"1.208,00", b"1.208,01"),
        EXPENSES_CSV.replace(b"1.208,00", b"?"),
        EXPENSES_CSV.decode("latin-1").encode(),
        REVENUES_CSV,
        b"",
    ]
    files = [
        make_export_file(n, "expenses", content) for n, content in enumerate(contents)
    ]
    files.append(
        make_export_file(7, "expenses", EXPENSES_CSV, exported_at="2024-01-31")
    )
    data_dir = write_input_tables(tmp_path, export_files=files)
    result_df = release.release_checked_exports(
        spark, data_dir, output_root=output_root, rate=Decimal(1)
    )
    quarantine_reasons = [
        "unbalanced",
        "unbalanced",
        "wrong_charset",
        "bad_header",
        "empty",
        "superseded",
    ]
    assert [row[4:] for row in rows(result_df)] == [
        ("superseded", 0, 0),
        ("released", 4, 1208),
        *[(reason, 0, 0) for reason in quarantine_reasons],
    ]
    tables = [zones.landing(EXPENSES), release.QUARANTINED_FILES, zones.raw(EXPENSES)]
    assert [Warehouse(spark, output_root).read(table).count() for table in tables] == [
        8,
        7,
        5,
    ]
