"""Data catalog for the zone tables, with column descriptions and lineage."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, zeroifnull

from erario.functions.dates import as_utc
from erario.ledgers import LEDGERS
from erario.operators.rates import RATE_DATE
from erario.plans.books import Books
from erario.plans.etl import run_budget_etl
from erario.plans.zone_builds import DEFAULT_RUN_TIME, build_fx_rates
from erario.session import run_concurrently
from erario.sources import zones
from erario.sources.literals import create_literal_df
from erario.sources.warehouse import Table, Warehouse

_LEDGER_TABLE_FACTORIES = (
    zones.landing,
    zones.raw,
    zones.rejected_files,
    zones.trusted,
    zones.unreadable_amounts,
)
ZONE_TABLES = (
    *(factory(ledger) for factory in _LEDGER_TABLE_FACTORIES for ledger in LEDGERS),
    zones.FX_RATES,
    zones.UNUSABLE_RESPONSES,
    zones.CONSOLIDATED,
)

COLUMN_DESCRIPTIONS = {
    "amount_text": "Amount in dollars as exported, in Brazilian notation and with its padding.",
    "collected": "Revenue of the line in reais, rounded to cents. Null if unreadable.",
    "export_id": "The file, or the earlier load, that the line came in.",
    "exported_at": "When the unit made the export.",
    "file_bytes": "The file's content, unchanged.",
    "file_id": "Identifier of the delivered file.",
    "file_name": "The sender's name for the file. Not unique.",
    "fiscal_month": "First day of the month that is reported.",
    "item": "What was paid or collected.",
    "ledger": "Side of the budget: expenses or revenues.",
    "line_no": "Place of the record in its file, from 1 after the header.",
    "loaded_at": "Time of the run that loaded the line.",
    "missing_headers": "The required headers that the file lacks.",
    "pair": "The currencies asked for, such as USD-BRL.",
    "quote_date": "The day that the rate was asked for.",
    "rate": "Last bid of the day, rounded to four places.",
    "reason": "Why the response gives no rate.",
    "response_id": "Identifier of the stored response of the rate service.",
    "source_id": "The funding source's number, as text with its leading zeros.",
    "source_label": "The funding source as exported: its id and name in one text.",
    "source_name": "The funding source's name. The ledgers are matched on it.",
    "spent": "Expense of the line in reais, rounded to cents. Null if unreadable.",
    "total_collected": "Revenue of the source name in reais, under all of its ids.",
    "total_spent": "Spending of the source id and name in reais.",
    "unit_id": "The budget unit that sent the file.",
}

_DEFINITIONS_SCHEMA = (
    "table_name string, zone string, table_description string, position int, column_name string, "
    "data_type string, description string, computed_from string, origins string"
)
CATALOG = Table(
    "catalog",
    "columns",
    "Every column of every zone table, with its meaning, its lineage and its table's freshness.",
    f"{_DEFINITIONS_SCHEMA}, row_count bigint, newest_input_at timestamp, refreshed_at timestamp",
)


def get_upstream_columns(
    column: str, tables: Sequence[Table] = ZONE_TABLES
) -> set[str]:
    """Return all direct and transitive upstream columns of a ``zone.table.column`` name."""
    table_name, _, column_name = column.rpartition(".")
    lineages = {table.full_name: table.lineage for table in tables}
    parents = set(lineages.get(table_name, {}).get(column_name, ()))
    return parents.union(*(get_upstream_columns(parent, tables) for parent in parents))


def _build_column_definitions(spark: SparkSession) -> DataFrame:
    rows = []
    for table in ZONE_TABLES:
        for position, column in enumerate(table.columns, start=1):
            upstream = get_upstream_columns(f"{table.full_name}.{column.name}")
            rows.append(
                (
                    table.full_name,
                    table.zone,
                    table.description,
                    position,
                    column.name,
                    column.dataType.simpleString(),
                    COLUMN_DESCRIPTIONS[column.name],
                    ", ".join(table.lineage[column.name]),
                    ", ".join(
                        sorted(name for name in upstream if name.startswith("input."))
                    ),
                )
            )
    return create_literal_df(spark, rows, _DEFINITIONS_SCHEMA)


def _count_table_rows(warehouse: Warehouse) -> DataFrame:
    dfs = [
        warehouse.read(table).select(lit(table.full_name).alias("table_name"))
        for table in ZONE_TABLES
    ]
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("table_name")
        .agg(count("*").alias("row_count"))
    )


def _get_latest_input_times(warehouse: Warehouse, books: Books) -> DataFrame:
    """Return the timestamp of the latest upstream export or FX response for each table."""
    inputs = {"input.fx_responses": books.fx_responses().select("fetched_at")}
    for landing_table in map(zones.landing, LEDGERS):
        inputs[landing_table.full_name] = warehouse.read(landing_table).select(
            "exported_at"
        )

    def get_downstream_tables(input_name: str) -> list[str]:
        return [
            table.full_name
            for table in ZONE_TABLES
            if table.full_name == input_name
            or any(
                upstream.startswith(f"{input_name}.")
                for column in table.lineage
                for upstream in get_upstream_columns(f"{table.full_name}.{column}")
            )
        ]

    latest_time_dfs = [
        timestamps.toDF("made_at")
        .agg(F.max("made_at").alias("made_at"))
        .withColumn("table_name", explode(lit(get_downstream_tables(input_name))))
        for input_name, timestamps in inputs.items()
    ]
    by_table = reduce(DataFrame.union, latest_time_dfs).groupBy("table_name")
    return by_table.agg(F.max("made_at").alias("newest_input_at"))


def publish_zone_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate_date: date = RATE_DATE,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Refresh all zones from the export files and publish a column-level catalog.

    Each entry has the column's data type, description, direct dependencies (``computed_from``)
    and upstream input columns (``origins``). It also has the table's row count, the timestamp of
    its latest upstream export or FX response, and its refresh time.
    """
    warehouse = Warehouse(spark, output_root)
    root = warehouse.root.path
    run_concurrently(
        spark,
        partial(
            run_budget_etl,
            spark,
            data_dir,
            output_root=root,
            rate_date=rate_date,
            run_time=run_time,
        ),
        partial(build_fx_rates, spark, data_dir, output_root=root),
    )
    entries = (
        _build_column_definitions(spark)
        .join(_count_table_rows(warehouse), "table_name", "left")
        .join(
            _get_latest_input_times(warehouse, Books(spark, data_dir)),
            "table_name",
            "left",
        )
        .withColumns(
            {
                "row_count": zeroifnull("row_count"),
                "refreshed_at": lit(as_utc(run_time)),
            }
        )
    )
    return warehouse.replace(CATALOG, entries).orderBy("table_name", "position")
