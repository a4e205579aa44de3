"""Naive pure-Python reference implementations of the library's rules, used as test oracles."""

import csv
import io
import re
from collections import namedtuple
from collections.abc import Iterable, Iterator
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

import pyarrow.parquet as pq

from erario import LEDGERS

Line = namedtuple(
    "Line", "ledger load_id line_no source_id source_name item amount loaded_at"
)
Record = namedtuple("Record", "file_id ledger line_no source_label item amount_text")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def round_to_cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))


def amount(text: str | None) -> Decimal | None:
    cleaned = (text or "").strip().replace(".", "")
    if not re.fullmatch(r"[+-]?([0-9]+,?[0-9]*|,[0-9]+)", cleaned):
        return None
    value = round_to_cents(Decimal(cleaned.replace(",", ".")))
    return value if abs(value) < 10**16 else None


def lines(data_dir: str) -> Iterator[Line]:
    """Yield the cleaned lines of both ledgers, converted to BRL at the fixed exchange rate."""
    for ledger in LEDGERS:
        for row in table(data_dir, f"raw_{ledger.name}"):
            label = row["source_label"]
            item = row["item"]
            usd = amount(row["amount_text"])
            if item is None or "TOTAL" in item:
                continue
            source = (
                [None, None] if label is None else [*label.split(" - ", 1), None][:2]
            )
            brl = None if usd is None else round_to_cents(usd * Decimal("5.1945"))
            yield Line(
                ledger.name,
                row["load_id"],
                row["line_no"],
                *source,
                item,
                brl,
                row["loaded_at"],
            )


def get_current_loads(data_dir: str) -> dict[tuple[str, int], dict]:
    """Return the latest load for each report, keyed by ledger and load ID."""
    loads = sorted(
        table(data_dir, "export_loads"),
        key=lambda row: (row["exported_at"], row["load_id"]),
    )
    latest = {
        (row["ledger"], row["unit_id"], row["fiscal_month"]): row for row in loads
    }
    return {(row["ledger"], row["load_id"]): row for row in latest.values()}


def csv_records(text: str) -> list[list[str | None]]:
    reader = csv.reader(io.StringIO(text, newline=""))
    return [[field or None for field in record] for record in reader if record]


def iter_export_records(data_dir: str, encoding: str) -> Iterator[Record]:
    """Yield the data records of every export file that has the required headers."""
    required_headers = {ledger.name: ledger.headers for ledger in LEDGERS}
    for file in table(data_dir, "export_files"):
        header, *records = csv_records(
            file["file_bytes"].decode(encoding, "replace")
        ) or [[]]
        if set(required_headers[file["ledger"]]) <= set(header):
            indices = [header.index(name) for name in required_headers[file["ledger"]]]
            for line_no, record in enumerate(records, start=1):
                fields = [record[i] if i < len(record) else None for i in indices]
                yield Record(file["file_id"], file["ledger"], line_no, *fields)


def edit_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance if it is within ``limit``, else any value above ``limit``."""
    if abs(len(left) - len(right)) > limit:
        return limit + 1
    prefix_len = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if prefix_len is None:
        return abs(len(left) - len(right))
    left, right = left[prefix_len:], right[prefix_len:]
    suffix_pairs = [(left[1:], right[1:]), (left[1:], right), (left, right[1:])]
    return 1 + min(edit_distance(a, b, limit - 1) for a, b in suffix_pairs)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
