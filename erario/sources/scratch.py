"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from erario.session import run_concurrently
from erario.sources.files import Location, TemporaryFolder


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="erario-")


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return Location(spark, folder)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, _get_local_temp_folder())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning, and Spark plans their joins using the table's actual size.
    """
    return _materialize_to_folder(
        TemporaryFolder(get_shared_folder(rows.sparkSession), "stage"), rows
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows``, read them back through ``spark``, and discard the files on exit."""
    folder = TemporaryFolder(get_shared_folder(spark), "stage")
    try:
        yield _materialize_to_folder(folder, rows)
    finally:
        folder.discard()


def _materialize_to_folder(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    location = folder.location / "rows"
    rows.write.parquet(location.path, compression="zstd")
    return location.spark.read.schema(rows.schema).parquet(location.path)
