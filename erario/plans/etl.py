"""Resumable end-to-end ETL pipeline, from export files to the refined table.

    land_expenses -> load_expenses -> clean_expenses -+
                                                      +-> consolidate
    land_revenues -> load_revenues -> clean_revenues -+

Tasks exchange data only through persisted tables, which makes a run resumable.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from erario.functions.dates import as_utc
from erario.functions.money import zero_if_null, total
from erario.ledgers import LEDGERS, Ledger
from erario.operators.groups import join_group_aggregates
from erario.operators.rates import RATE_DATE, resolve_rate, require_rate
from erario.plans.books import Books
from erario.plans.journal import RetryPolicy, RunJournal
from erario.plans.zone_builds import (
    DEFAULT_RUN_TIME,
    read_lines_with_lineage,
    write_consolidated,
    write_raw,
    write_trusted,
)
from erario.session import run_concurrently
from erario.sources import zones
from erario.sources.csv_files import PART_BYTES, read_in_parts
from erario.sources.plain_files import list_plain_files
from erario.sources.tables import union_ledgers
from erario.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


class RunFailedError(RuntimeError):
    """Raised when a task exhausts its retries. The run can be resumed once the cause is fixed."""


class RunSupersededError(RuntimeError):
    """Raised when a run can't be resumed because another writer overwrote one of its tables."""


@dataclass(frozen=True)
class Task:
    """A pipeline step and the output table it overwrites."""

    name: str
    output: Table
    action: Callable[[], object]


class EtlRun:
    """An ETL run initialized in a warehouse. All of its state is loaded from the run journal."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.warehouse = warehouse
        self.run_id = run_id
        self.journal = RunJournal(warehouse.root / "runs" / run_id)
        settings = self.journal.settings()
        self._books = Books(
            warehouse.spark, settings["data_dir"], Decimal(settings["rate"])
        )
        self._run_time = datetime.fromisoformat(settings["run_time"])
        self._part_bytes = settings["part_bytes"]
        self._branches = [self._branch(ledger) for ledger in LEDGERS]
        self._consolidate = Task("consolidate", zones.CONSOLIDATED, self._write_refined)
        self.tasks = [
            *(task for branch in self._branches for task in branch),
            self._consolidate,
        ]

    @classmethod
    def set_up(
        cls,
        warehouse: Warehouse,
        data_dir: str,
        rate: Decimal,
        run_time: datetime,
        run_id: str | None = None,
        part_bytes: int | None = None,
    ) -> "EtlRun":
        """Create a run and persist its settings, so both ledgers use the same rate and load time.

        If ``part_bytes`` is set, the run reads plain files, split into parts of that size.
        """
        run_id = run_id or uuid.uuid4().hex
        RunJournal(warehouse.root / "runs" / run_id).save_settings(
            {
                "data_dir": data_dir,
                "rate": str(rate),
                "run_time": as_utc(run_time).isoformat(),
                "part_bytes": part_bytes,
            }
        )
        return cls(warehouse, run_id)

    def _branch(self, ledger: Ledger) -> list[Task]:
        store = self.warehouse
        books = self._books
        in_parts = self._part_bytes is not None
        landing_table = (
            zones.landed_parts(ledger) if in_parts else zones.landing(ledger)
        )

        def land_files() -> None:
            if in_parts:
                files = list_plain_files(store.spark, books.data_dir).filter(
                    ledger.owns_row()
                )
                store.replace(landing_table, read_in_parts(files, self._part_bytes))
            else:
                store.replace(landing_table, books.export_files(ledger))

        def load_raw() -> None:
            write_raw(
                store,
                ledger,
                store.read(landing_table),
                self._run_time,
                in_parts=in_parts,
            )

        def clean_raw() -> None:
            write_trusted(
                store,
                ledger,
                store.read(zones.raw(ledger)),
                books.rate,
                traced=in_parts,
            )

        return [
            Task(f"land_{ledger.name}", landing_table, land_files),
            Task(f"load_{ledger.name}", zones.raw(ledger), load_raw),
            Task(f"clean_{ledger.name}", zones.trusted(ledger), clean_raw),
        ]

    def _version_of(self, task: Task) -> int:
        return self.warehouse.open(task.output).version()

    def _write_refined(self) -> None:
        trusted_dfs = [self.warehouse.read(zones.trusted(ledger)) for ledger in LEDGERS]
        write_consolidated(self.warehouse, *trusted_dfs)

    def execute(
        self,
        policy: RetryPolicy,
        before_attempt: Callable[[Task], None] = lambda task: None,
    ) -> DataFrame:
        """Run the unfinished tasks, with both branches in parallel, and return the refined table.

        A task that exhausts its retries blocks only its downstream tasks. The ``before_attempt``
        hook runs as part of every attempt, so an exception from it fails that attempt.
        """
        finished = self.journal.finished_tasks()
        for task in self.tasks:
            if task.name in finished and finished[task.name] != self._version_of(task):
                raise RunSupersededError(
                    f"{task.output.full_name} has changed since run {self.run_id} wrote it; "
                    "start a new run"
                )
        execution = self.journal.begin_execution()

        def run_task(task: Task) -> int:
            before_attempt(task)
            task.action()
            return self._version_of(task)

        def run_sequentially(tasks: list[Task]) -> bool:
            return all(
                task.name in finished
                or self.journal.try_task(
                    execution, task.name, partial(run_task, task), policy
                )
                for task in tasks
            )

        branches = [partial(run_sequentially, branch) for branch in self._branches]
        if all(run_concurrently(self.warehouse.spark, *branches)):
            run_sequentially([self._consolidate])

        finished = self.journal.finished_tasks()
        unfinished = [task.name for task in self.tasks if task.name not in finished]
        self.journal.end_execution(execution, unfinished)
        if unfinished:
            raise RunFailedError(
                f"run {self.run_id} failed; unfinished: {', '.join(unfinished)}"
            )
        log.info(
            "run %s succeeded; its zones are in %s",
            self.run_id,
            self.warehouse.root.path,
        )
        return self.warehouse.read(zones.CONSOLIDATED)


def run_budget_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate_date: date = RATE_DATE,
    rate: Decimal | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    run_id: str | None = None,
    retry_delay: float = RetryPolicy.delay_seconds,
) -> DataFrame:
    """Process export files through the landing, raw and trusted zones into the refined table.

    Every zone is overwritten. Amounts are converted at ``rate``, defaulting to the stored rate for
    ``rate_date``; if neither is available, the run fails before writing. Files with an invalid
    header are recorded as rejected and skipped. A failed run raises ``RunFailedError`` and can be
    resumed with ``resume_run``.
    """
    rate = resolve_rate(rate, Books(spark, data_dir).fx_responses, rate_date)
    run = EtlRun.set_up(Warehouse(spark, output_root), data_dir, rate, run_time, run_id)
    return run.execute(RetryPolicy(delay_seconds=retry_delay))


def build_zones_from_large_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    part_bytes: int = PART_BYTES,
    rates_dir: str | None = None,
    rate_date: date = RATE_DATE,
    rate: Decimal | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    run_id: str | None = None,
    retry_delay: float = RetryPolicy.delay_seconds,
) -> DataFrame:
    """Run the full pipeline on a directory of plain CSV files of any size.

    Files larger than ``part_bytes`` are split into parts that are landed and loaded in parallel.
    Output rows, rules and retries match ``run_budget_etl``. Set ``rates_dir`` to read the stored
    rates from another directory. Use ``account_for_files`` afterwards for a per-file audit.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    rate = resolve_rate(
        rate, Books(spark, rates_dir or data_dir).fx_responses, rate_date
    )
    run = EtlRun.set_up(
        Warehouse(spark, output_root), data_dir, rate, run_time, run_id, part_bytes
    )
    return run.execute(RetryPolicy(delay_seconds=retry_delay))


def account_for_files(spark: SparkSession, output_root: str) -> DataFrame:
    """Audit each file landed by ``build_zones_from_large_files`` across the zone tables.

    Returns whether the file was accepted, its raw and trusted row counts, its total ``amount``,
    and the portion of that amount whose source name appears in the refined table.
    """
    warehouse = Warehouse(spark, output_root)

    def read_zone(table_factory: Callable[[Ledger], Table]) -> DataFrame:
        return union_ledgers(
            lambda ledger: warehouse.read(table_factory(ledger)).drop("ledger")
        )

    refined_sources = (
        warehouse.read(zones.CONSOLIDATED).select("source_name").distinct()
    )
    grouped_lines = read_lines_with_lineage(warehouse).groupBy("file_id", "source_name")
    totals = grouped_lines.agg(
        count("*").alias("lines"), total("amount").alias("amount")
    )
    trusted_stats = (
        join_group_aggregates(
            totals,
            refined_sources.withColumn("refined", lit(True)),
            ["source_name"],
            "left",
        )
        .groupBy("file_id")
        .agg(
            F.sum("lines").alias("trusted_rows"),
            total("amount").alias("amount"),
            total(when(col("refined"), col("amount"))).alias("refined_amount"),
        )
    )
    raw_counts = (
        read_zone(zones.raw).groupBy("file_id").agg(count("*").alias("raw_rows"))
    )
    return (
        read_zone(zones.landed_parts)
        .filter(col("part_offset") == 0)
        .join(
            read_zone(zones.rejected_files).select("file_id", "missing_headers"),
            "file_id",
            "left",
        )
        .join(raw_counts, "file_id", "left")
        .join(trusted_stats, "file_id", "left")
        .select(
            "file_id",
            "ledger",
            "size_bytes",
            isnull("missing_headers").alias("accepted"),
            *[zeroifnull(name).alias(name) for name in ("raw_rows", "trusted_rows")],
            *[zero_if_null(name).alias(name) for name in ("amount", "refined_amount")],
        )
    )


def resume_run(
    spark: SparkSession,
    output_root: str,
    *,
    run_id: str,
    retry_delay: float = RetryPolicy.delay_seconds,
) -> DataFrame:
    """Resume an interrupted run from its persisted state, running only the unfinished tasks.

    Raises ``RunSupersededError`` if a later run has overwritten any of its tables.
    """
    run = EtlRun(Warehouse(spark, output_root), run_id)
    return run.execute(RetryPolicy(delay_seconds=retry_delay))


def resume_budget_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    failing_task: str = "clean_revenues",
    retry_delay: float = 0,
) -> DataFrame:
    """Test recovery by running the pipeline with a failure injected into one task, then resuming.

    Returns each task's attempt counts for the first and second execution, and its output row count.
    """

    def inject_failure(task: Task) -> None:
        if task.name == failing_task:
            raise OSError("outage staged for a recovery drill")

    warehouse = Warehouse(spark, output_root)
    rate = require_rate(Books(spark, data_dir).fx_responses(), RATE_DATE)
    run = EtlRun.set_up(warehouse, data_dir, rate, DEFAULT_RUN_TIME)
    if failing_task not in [task.name for task in run.tasks]:
        raise ValueError(f"no task is named {failing_task}")
    try:
        run.execute(RetryPolicy(delay_seconds=retry_delay), inject_failure)
    except RunFailedError as exc:
        log.warning("%s", exc)
    resume_run(spark, warehouse.root.path, run_id=run.run_id, retry_delay=retry_delay)

    attempt_counts = (
        run.journal.attempts()
        .groupBy("task_name")
        .agg(
            count_if(col("execution") == 1).cast("int").alias("first_attempts"),
            count_if(col("execution") == 2).cast("int").alias("second_attempts"),
        )
    )
    output_dfs = [
        warehouse.read(task.output).select(lit(task.name).alias("task_name"))
        for task in run.tasks
    ]
    row_counts = reduce(DataFrame.union, output_dfs).groupBy("task_name").count()
    return attempt_counts.join(row_counts, "task_name", "left").select(
        *attempt_counts.columns, zeroifnull("count").alias("row_count")
    )
