"""Tests for warehouse table writes, overwrites, upserts and atomicity on failure."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error, struct, when

from erario.sources.files import Location
from erario.sources.scratch import materialize, get_shared_folder, staged
from erario.sources.warehouse import MAX_SMALL_WRITES, Table, Warehouse
from tests.building import make_df
from tests.comparing import rows

SCHEMA = "id int, note string, year int"
OVERWRITE_TABLE = Table("zone", "whole", "Replaced whole.", SCHEMA)
PARTITIONED_OVERWRITE_TABLE = Table(
    "zone", "by_year", "Replaced by year.", SCHEMA, partition_by="year"
)
UPSERT_TABLE = Table("zone", "merged", "Merged by id.", SCHEMA, key=("id",))
PARTITIONED_UPSERT_TABLE = Table(
    "zone", "yearly", "Merged.", SCHEMA, partition_by="year", key=("id", "year")
)
WRITE_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def warehouse(spark, output_root):
    return Warehouse(spark, output_root)


@pytest.fixture
def notes(spark):
    return lambda *records: make_df(spark, records, SCHEMA)


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose write fails in one task after most rows are written."""
    note = when(col("id") == 999, raise_error("made-up failure")).otherwise("new")
    return spark.range(1000, numPartitions=4).select(
        "id", note.alias("note"), lit(2020).alias("year")
    )


def test_replace_overwrites_rows_and_schema(spark, warehouse, notes):
    warehouse.replace(OVERWRITE_TABLE, notes((1, "a", 2020), (2, "b", 2021)))
    warehouse.replace(
        Table("zone", "whole", "Narrower.", "id int"), notes((3, "c", 2022))
    )
    assert rows(spark.read.parquet(*warehouse.open(OVERWRITE_TABLE).paths())) == [(3,)]


def test_replace_overwrites_all_partitions_even_in_dynamic_mode(
    warehouse, notes, configured
):
    configured({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse.replace(PARTITIONED_OVERWRITE_TABLE, notes((1, "a", 2020)))
    assert rows(
        warehouse.replace(PARTITIONED_OVERWRITE_TABLE, notes((2, "b", 2021)))
    ) == [(2, "b", 2021)]


@pytest.mark.parametrize("unfit_ids", [[], [2], [1, 2]])
def test_invalid_rows_are_quarantined_in_single_pass(
    spark, warehouse, notes, unfit_ids
):
    records = [(1, "a", 2020), (2, None, 2021)]
    table = warehouse.open(OVERWRITE_TABLE)
    table.replace_and_divert(
        notes(*records), col("id").isin(unfit_ids), warehouse.open(UPSERT_TABLE).replace
    )
    assert rows(warehouse.read(UPSERT_TABLE)) == [
        row for row in records if row[0] in unfit_ids
    ]
    assert rows(spark.read.parquet(*table.paths())) == [
        r for r in records if r[0] not in unfit_ids
    ]
    assert len(table.location.names()) == 1


def test_report_reads_violations_from_written_files(warehouse, notes):
    table = warehouse.open(OVERWRITE_TABLE)
    reports = []
    violation = when(isnull("note"), struct("id"))
    stored_df = table.replace_and_report(
        notes((1, "a", 20), (2, None, 21)), violation, reports.append
    )
    assert rows(stored_df) == [(1, "a", 20), (2, None, 21)]
    assert rows(reports[0]) == [(2,)]
    assert set(reports[0].inputFiles()) == set(stored_df.inputFiles())


def test_failed_side_output_leaves_table_unchanged(warehouse, notes):
    def fail(_):
        raise OSError("made-up failure")

    table = warehouse.open(OVERWRITE_TABLE)
    table.replace(notes((1, "old", 2020)))
    with pytest.raises(OSError):
        table.replace_and_report(notes((2, "new", 2021)), struct("id"), fail)
    with pytest.raises(OSError):
        table.replace_and_divert(notes((2, "new", 2021)), lit(False), fail)
    assert rows(table.read()) == [(1, "old", 2020)]


def test_write_fails_on_unwritable_root(spark, notes, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(WRITE_ERRORS):
        Warehouse(spark, str(tmp_path / "file")).replace(
            OVERWRITE_TABLE, notes((1, "a", 2020))
        )


def test_failed_write_leaves_no_partial_table(warehouse, failing_rows):
    with pytest.raises(WRITE_ERRORS):
        warehouse.replace(OVERWRITE_TABLE, failing_rows)
    with pytest.raises(FileNotFoundError):
        warehouse.read(OVERWRITE_TABLE)


def test_replace_does_not_delete_existing_files(warehouse, notes, output_root):
    unmanaged_file = Path(output_root, "zone", "whole", "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("someone else's file")
    warehouse.replace(OVERWRITE_TABLE, notes((1, "a", 2020)))
    paths_before = set(Path(output_root).rglob("*"))
    assert rows(warehouse.replace(OVERWRITE_TABLE, notes((2, "b", 2021)))) == [
        (2, "b", 2021)
    ]
    assert unmanaged_file in paths_before and paths_before < set(
        Path(output_root).rglob("*")
    )
    assert len(warehouse.open(OVERWRITE_TABLE).superseded_paths()) == 1


def test_replace_partitions_overwrites_only_specified_partitions(warehouse, notes):
    table = warehouse.open(PARTITIONED_OVERWRITE_TABLE)
    table.replace(notes((1, "a", 2020), (2, "b", 2021), (3, "c", 2022), (4, "d", 2023)))
    table.replace_partitions(notes((5, "e", 2021)), ["2021", "2022"])
    table.replace_partitions(notes(), ["2023"])
    assert rows(table.read()) == [(1, "a", 2020), (5, "e", 2021)]


def test_upsert_rewrites_only_affected_partitions(warehouse, notes):
    table = warehouse.open(PARTITIONED_UPSERT_TABLE)
    table.upsert(notes((1, "a", 2021), (2, "b", 2021), (3, "c", 2022)))
    unaffected_files = table.read(["2022"]).inputFiles()
    table.upsert(notes((1, "new", 2021), (4, "d", 2023)))
    assert rows(table.read()) == [
        (1, "new", 2021),
        (2, "b", 2021),
        (3, "c", 2022),
        (4, "d", 2023),
    ]
    assert table.read(["2022"]).inputFiles() == unaffected_files
    assert [Path(path).name for path in table.superseded_paths()] == ["year=2021"]


def test_unpartitioned_upsert_rewrites_only_commits_with_matching_keys(
    warehouse, notes
):
    table = warehouse.open(UPSERT_TABLE)
    table.upsert(notes((1, "a", 2020)))
    unaffected_files = set(table.read().inputFiles())
    table.upsert(notes((2, "b", 2021), (3, "c", 2022)))
    table.upsert(notes((2, "moved", 2023)))
    assert rows(table.read()) == [(1, "a", 2020), (2, "moved", 2023), (3, "c", 2022)]
    assert unaffected_files < set(table.read().inputFiles())
    assert len(table.superseded_paths()) == 1


def test_upsert_rewrites_only_files_with_matching_keys(
    spark, warehouse, notes, configured
):
    configured({"spark.sql.files.maxRecordsPerFile": "3"})
    table = warehouse.open(PARTITIONED_UPSERT_TABLE)
    table.upsert(notes(*[(n, "old", 2020) for n in range(12)]))
    files_before = set(table.read().inputFiles())
    table.upsert(notes((5, "new", 2020)))
    [rewritten_file] = files_before - set(table.read().inputFiles())
    assert table.superseded_paths() == [rewritten_file.removeprefix("file://")]
    current_df = spark.read.option("recursiveFileLookup", True).parquet(*table.paths())
    assert rows(current_df) == [(n, "new" if n == 5 else "old") for n in range(12)]


def test_repeated_appends_compact_small_files(spark, warehouse, notes, output_root):
    table = warehouse.open(PARTITIONED_UPSERT_TABLE)
    for n in range(20):
        table.append(notes((n, "a", 2020)))
        assert len(table.paths()) <= MAX_SMALL_WRITES
    reopened = Warehouse(spark, output_root).open(PARTITIONED_UPSERT_TABLE)
    assert reopened.version() == table.version() > 20
    assert rows(reopened.read()) == [(n, "a", 2020) for n in range(20)]


def test_upsert_deletes_keys_without_replacement_rows(warehouse, notes):
    table = warehouse.open(UPSERT_TABLE)
    table.upsert(notes((1, "a", 2020), (2, "b", 2021)))
    table.upsert(notes(), replacing=notes((2, None, None)))
    assert rows(table.read()) == [(1, "a", 2020)]


def test_failed_write_keeps_previous_version(
    spark, warehouse, notes, failing_rows, output_root
):
    table = warehouse.open(UPSERT_TABLE)
    table.replace(notes((1, "a", 2020)), batch=0)
    with pytest.raises(WRITE_ERRORS):
        table.replace(failing_rows, batch=1)
    reopened = Warehouse(spark, output_root).open(UPSERT_TABLE)
    assert rows(reopened.read()) == [(1, "a", 2020)]
    assert reopened.has_applied(0) and not reopened.has_applied(1)


def test_readers_have_snapshot_isolation(warehouse, notes):
    before_df = warehouse.replace(UPSERT_TABLE, notes((1, "a", 2020)))
    after_df = warehouse.replace(UPSERT_TABLE, notes((2, "b", 2020)))
    assert (rows(before_df), rows(after_df)) == ([(1, "a", 2020)], [(2, "b", 2020)])


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    json_file = Location(spark, str(tmp_path)) / "folder" / "a.json"
    json_file.create_json({"name": "ação"})
    with pytest.raises(FileExistsError):
        json_file.create_json({})
    assert json_file.read_json() == {"name": "ação"}


def test_scratch_tables_are_written_to_shared_folder(spark, notes):
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(shared_uri)
        for path in materialize(notes((1, "a", 2020))).inputFiles()
    )
    with staged(notes((1, "a", 2020)), spark) as staged_df:
        files = [Path(path.removeprefix("file://")) for path in staged_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
