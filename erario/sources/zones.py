"""Ledger table definitions for the landing, raw, trusted, refined and quality zones."""

from dataclasses import replace

from erario.ledgers import EXPENSES, RECORD_FIELDS, REVENUES, Ledger
from erario.sources.tables import SCHEMAS
from erario.sources.warehouse import Table


def _qualify_columns(table: Table, *column_names: str) -> tuple[str, ...]:
    return tuple(f"{table.full_name}.{name}" for name in column_names)


FX_RATES = Table(
    "trusted",
    "fx_rates",
    "One exchange rate per currency pair and day: the last bid of the latest usable response.",
    "pair string, quote_date date, rate decimal(10,4), response_id bigint",
    lineage={
        "pair": ("input.fx_responses.pair",),
        "quote_date": ("input.fx_responses.quote_date",),
        "rate": ("input.fx_responses.body",),
        "response_id": ("input.fx_responses.response_id",),
    },
)

UNUSABLE_RESPONSES = Table(
    "quality",
    "unusable_fx_responses",
    "Responses of the exchange-rate service that give no rate, with the reason.",
    "response_id bigint, pair string, quote_date date, reason string",
    lineage={
        "response_id": ("input.fx_responses.response_id",),
        "pair": ("input.fx_responses.pair",),
        "quote_date": ("input.fx_responses.quote_date",),
        "reason": ("input.fx_responses.http_status", "input.fx_responses.body"),
    },
)


def landing(ledger: Ledger) -> Table:
    """Return the ledger's landing table."""
    schema = SCHEMAS["export_files"]
    column_names = [column.split()[0] for column in schema.split(",")]
    return Table(
        "landing",
        ledger.name,
        f"Every delivered export of {ledger.name}, byte for byte, with its delivery details.",
        schema,
        key=("file_id",),
        lineage={name: (f"input.export_files.{name}",) for name in column_names},
    )


def landed_parts(ledger: Ledger) -> Table:
    """Return the ledger's landing table that stores files of any size in chunks."""
    return Table(
        "landing",
        f"{ledger.name}_parts",
        f"Every delivered export of {ledger.name}, byte for byte, in parts of whole records.",
        f"{SCHEMAS['export_files']}, size_bytes bigint, part_offset bigint, part_length bigint",
    )


def raw(ledger: Ledger) -> Table:
    """Return the ledger's raw table."""
    content_lineage = _qualify_columns(landing(ledger), "file_bytes")
    return Table(
        "raw",
        ledger.name,
        f"The records of accepted exports of {ledger.name} as text, without each file's last.",
        "file_id bigint, line_no int, source_label string, item string, amount_text string, "
        "loaded_at timestamp",
        lineage={
            "file_id": _qualify_columns(landing(ledger), "file_id"),
            **dict.fromkeys(["line_no", *RECORD_FIELDS], content_lineage),
            "loaded_at": ("input.run.run_time",),
        },
    )


def rejected_files(ledger: Ledger) -> Table:
    """Return the quality table of files rejected from the ledger's raw table."""
    landing_table = landing(ledger)
    return Table(
        "quality",
        f"rejected_{ledger.name}",
        f"Exports of {ledger.name} that were not loaded, with the headers they lack.",
        "file_id bigint, file_name string, missing_headers array<string>",
        lineage={
            "file_id": _qualify_columns(landing_table, "file_id"),
            "file_name": _qualify_columns(landing_table, "file_name"),
            "missing_headers": _qualify_columns(landing_table, "file_bytes"),
        },
    )


def trusted(ledger: Ledger) -> Table:
    """Return the ledger's trusted table."""
    raw_table = raw(ledger)
    return Table(
        "trusted",
        ledger.name,
        f"Line items of {ledger.name} in reais, with the funding source split into id and name.",
        f"source_id string, source_name string, item string, {ledger.measure} decimal(20,2), "
        "loaded_at timestamp",
        lineage={
            "source_id": _qualify_columns(raw_table, "source_label"),
            "source_name": _qualify_columns(raw_table, "source_label"),
            "item": _qualify_columns(raw_table, "item"),
            ledger.measure: _qualify_columns(raw_table, "amount_text")
            + _qualify_columns(FX_RATES, "rate"),
            "loaded_at": _qualify_columns(raw_table, "loaded_at"),
        },
    )


def traced(ledger: Ledger) -> Table:
    """Return the ledger's trusted table with ``file_id`` added, for jobs that track lineage."""
    table = trusted(ledger)
    return replace(table, schema=f"{table.schema}, file_id bigint")


def unreadable_amounts(ledger: Ledger) -> Table:
    """Return the quality table of lines loaded into the trusted table with a null amount."""
    raw_table = raw(ledger)
    return Table(
        "quality",
        f"unreadable_{ledger.name}",
        f"Line items of {ledger.name} whose amount is missing or can't be read.",
        "export_id bigint, line_no int, source_label string, item string, amount_text string",
        lineage={
            "export_id": _qualify_columns(raw_table, "file_id"),
            **{
                name: _qualify_columns(raw_table, name)
                for name in ["line_no", *RECORD_FIELDS]
            },
        },
    )


CONSOLIDATED = Table(
    "refined",
    "consolidated",
    "Total spent and total collected for each funding source that is named in both ledgers.",
    "source_id string, source_name string, total_spent decimal(30,2), "
    "total_collected decimal(30,2)",
    lineage={
        "source_id": _qualify_columns(trusted(EXPENSES), "source_id"),
        "source_name": (
            _qualify_columns(trusted(EXPENSES), "source_name")
            + _qualify_columns(trusted(REVENUES), "source_name")
        ),
        "total_spent": _qualify_columns(trusted(EXPENSES), "spent"),
        "total_collected": _qualify_columns(trusted(REVENUES), "collected"),
    },
)
