"""Helpers for starting, checkpointing and awaiting streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from erario.sources.scratch import staged
from erario.sources.tables import union_ledgers, stream_table
from erario.sources.warehouse import Warehouse


@dataclass(frozen=True)
class InputStreams:
    """Streaming sources for ``data_dir``, limited to ``files_per_batch`` files per micro-batch."""

    spark: SparkSession
    data_dir: str
    files_per_batch: int | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, self.data_dir, name, self.files_per_batch)

    def raw(self) -> DataFrame:
        """Union both raw tables into one stream with a ``ledger`` column."""
        return union_ledgers(lambda ledger: self.table(f"raw_{ledger.name}"))


def foreach_changed_batch(
    agg_df: DataFrame, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's updated aggregate rows to ``write_batch``.

    The rows are staged so ``write_batch`` can read them repeatedly and use adaptive query
    execution, which Spark disables in stateful streams. Batches are replayed after a failure, so
    ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df, agg_df.sparkSession) as staged_df:
            write_batch(staged_df)

    return agg_df.writeStream.outputMode("update").foreachBatch(process_batch)


def run_streams(
    warehouse: Warehouse, writers: Mapping[str, DataStreamWriter], every: str | None
) -> None:
    """Run named streams until all available data is processed or, with ``every``, until one stops.

    ``every`` is a trigger interval such as ``"1 minute"``. Checkpoints are stored alongside the
    output tables, so rerunning on the same warehouse resumes where the streams left off.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint = warehouse.root / "checkpoints" / name
            queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)
            )
        should_stop = any if every else all
        while not should_stop([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
