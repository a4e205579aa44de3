"""Helpers for building small input datasets. All rows, names and file contents are synthetic."""

import json
import uuid
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EXPENSES_CSV = """Fonte de Recursos,Despesa,Liquidado,
001 - TESOURO,SALÁRIOS," 1.000,00 ",
001 - TESOURO,"AUXÍLIO, 13º"," 10,00 ",
002 - FUNDO - SUPERAVIT,OBRAS," 200,00 ",
002 - FUNDO - SUPERAVIT,SUBTOTAL OBRAS," 200,00 ",
003 - AVULSA,ESTORNO," -2,00 ",
,TOTAL," 1.208,00 ",
""".encode("latin-1")

REVENUES_CSV = """Fonte de Recursos,Receita,Arrecadado
001 - TESOURO,ICMS," 2.000,00 "
001 - TESOURO,IPVA," 0,01 "
092 - FUNDO - SUPERAVIT,TAXAS," 100,00 "
099 - EXTRA,OUTRAS," 0,00 "
,TOTAL," 2.100,01 "
""".encode("latin-1")


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_raw_line(load_id, line_no, label, item, amount, loaded_at="2023-01-15"):
    return (load_id, line_no, label, item, amount, parse_utc_timestamp(loaded_at))


def make_raw_lines(*records, load_id=1, loaded_at="2023-01-15"):
    """Build the raw rows of a single load from (label, item, amount) records."""
    return [
        make_raw_line(load_id, n, *record, loaded_at)
        for n, record in enumerate(records, start=1)
    ]


def load(load_id, ledger, unit_id=1, month="2023-01", exported_at="2023-02-01"):
    return (
        load_id,
        ledger,
        unit_id,
        date.fromisoformat(f"{month}-01"),
        parse_utc_timestamp(exported_at),
    )


def make_export_file(
    file_id, ledger, content, unit_id=1, month="2024-01", exported_at="2024-02-01"
):
    return (
        *load(file_id, ledger, unit_id, month, exported_at),
        "relatório.csv",
        content,
    )


def make_response(
    response_id,
    body,
    day="2022-06-22",
    fetched_at="2022-06-23",
    status=200,
    pair="USD-BRL",
):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (
        response_id,
        pair,
        date.fromisoformat(day),
        parse_utc_timestamp(fetched_at),
        status,
        text,
    )


def add_rows(folder, table_name: str, rows) -> None:
    """Append a Parquet file to an input table atomically, so streams never read a partial file."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(rows, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_input_tables(folder, **tables) -> str:
    """Write all input tables and return their directory.

    Omitted tables are empty, except ``fx_responses``, which defaults to one valid rate of 5.1945.
    """
    tables.setdefault("fx_responses", [make_response(1, [{"bid": "5.1945"}])])
    data_dir = Path(folder, "books")
    for name in SCHEMAS:
        add_rows(data_dir, name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _make_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def _make_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
