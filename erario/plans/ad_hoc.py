"""Run ad hoc SQL queries against the warehouse zones."""

from pyspark.sql import DataFrame, SparkSession

from erario.ledgers import EXPENSES, REVENUES
from erario.plans.catalog import ZONE_TABLES
from erario.sources import zones
from erario.sources.warehouse import Warehouse

# The budget's original Portuguese names for the trusted and refined columns.
PORTUGUESE_COLUMNS = {
    "source_id": "id_fonte_recurso",
    "source_name": "nome_fonte_recurso",
    "spent": "liquidado",
    "collected": "arrecadado",
    "total_spent": "total_liquidado",
    "total_collected": "total_arrecadado",
    "loaded_at": "dt_insert",
}
PORTUGUESE_VIEWS = {
    "despesas": (zones.trusted(EXPENSES), {"item": "despesa"}),
    "receitas": (zones.trusted(REVENUES), {"item": "receita"}),
    "consolidado": (zones.CONSOLIDATED, {}),
}


def register_views(warehouse: Warehouse) -> None:
    """Register each existing zone table as a temporary view, e.g. ``trusted_expenses``.

    The trusted and refined tables are also registered under their Portuguese names.
    """
    for table in ZONE_TABLES:
        if warehouse.open(table).exists():
            warehouse.read(table).createOrReplaceTempView(f"{table.zone}_{table.name}")
    for view, (table, extra_renames) in PORTUGUESE_VIEWS.items():
        if warehouse.open(table).exists():
            renamed = warehouse.read(table).withColumnsRenamed(
                PORTUGUESE_COLUMNS | extra_renames
            )
            renamed.createOrReplaceTempView(view)


def query_zones(spark: SparkSession, output_root: str, *, sql: str) -> DataFrame:
    """Run a SQL query against the zone tables written by a full pipeline run.

    Tables are named like ``refined_consolidated``, or ``despesas``, ``receitas``, ``consolidado``.
    """
    register_views(Warehouse(spark, output_root))
    return spark.sql(sql)
