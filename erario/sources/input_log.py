"""Track which raw table files an incremental job has ingested.

Rows can arrive weeks late, so new data is detected by file rather than by load timestamp.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from erario.ledgers import Ledger
from erario.sources.literals import create_literal_df
from erario.sources.tables import SCHEMAS, union_ledgers, escape_glob_path
from erario.sources.warehouse import Table, Warehouse

_SCHEMA = "ledger string, path string, size_bytes bigint, modified_micros bigint, delivery bigint"
_NULL_FILE_ENTRY = (None,) * 4


@dataclass(frozen=True)
class InputBatch:
    """The ``raw`` rows from the new files discovered in one run. Batch numbers increase from 1.

    A batch with ``starts_over`` is a full refresh: it holds all files and replaces earlier batches.
    """

    number: int
    raw: DataFrame
    starts_over: bool


def iter_pending_batches(
    warehouse: Warehouse, job: str, data_dir: str
) -> Iterator[InputBatch]:
    """Yield unprocessed batches for ``job``. Advancing the iterator commits the previous batch.

    Each batch is logged before it is yielded, so after a failure it is replayed with the same
    number and rows, even if new files have arrived. If a logged file was modified or deleted, for
    example by compaction, the job must do a full refresh.
    """
    spark = warehouse.spark
    description = (
        "The files of the raw tables, with the delivery in which each was taken in."
    )
    log = warehouse.open(Table("inputs", job, description, _SCHEMA, key=("path",)))

    def list_files(ledger: Ledger) -> DataFrame:
        listing = spark.read.load(f"{data_dir}/raw_{ledger.name}.parquet", "binaryFile")
        return listing.select(
            "path", "length", unix_micros("modificationTime").alias("modified")
        )

    def read_files(files: Collection[tuple]) -> DataFrame:
        def read_ledger_files(ledger: Ledger) -> DataFrame:
            paths = [
                escape_glob_path(path)
                for ledger_name, path, *_ in files
                if ledger_name == ledger.name
            ]
            return spark.read.schema(SCHEMAS[f"raw_{ledger.name}"]).parquet(*paths)

        return union_ledgers(read_ledger_files)

    # The sentinel entry allows a batch with no files to be logged.
    current_files = {_NULL_FILE_ENTRY, *map(tuple, union_ledgers(list_files).collect())}
    batch_by_file = {row[:-1]: row.delivery for row in log.read().collect()}
    batch_number = max(batch_by_file.values(), default=0) + 1
    if batch_by_file.keys() - current_files:
        batch_by_file = {}
    if new_files := current_files - batch_by_file.keys():
        write_log = log.append if batch_by_file else log.replace
        write_log(
            create_literal_df(
                spark, [(*file, batch_number) for file in new_files], _SCHEMA
            )
        )
        batch_by_file |= dict.fromkeys(new_files, batch_number)

    batch_numbers = sorted(set(batch_by_file.values()))
    last_committed = log.last_batch() or 0
    for batch_number in batch_numbers:
        if batch_number > last_committed:
            files = [
                file
                for file, file_batch in batch_by_file.items()
                if file_batch == batch_number
            ]
            yield InputBatch(
                batch_number,
                read_files(files),
                starts_over=batch_number == batch_numbers[0],
            )
            log.confirm(batch_number)
