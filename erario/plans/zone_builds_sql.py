"""DuckDB SQL equivalents of the jobs in ``zone_builds``."""

from erario.plans.books_sql import DAILY_RATE, FIXED_RUN_TIME, to_reais, build_query

LANDED_FILES = """
SELECT file_id, ledger, file_name, octet_length(file_bytes) AS size_bytes,
    sha256(file_bytes) AS sha256
FROM export_files"""


def _build_raw_query(ledger: str) -> str:
    return build_query(f"""
    SELECT file_id, line_no, source_label, item, amount_text, {FIXED_RUN_TIME} AS loaded_at
    FROM file_lines WHERE ledger = '{ledger}'""")


def _build_trusted_query(ledger: str, measure: str) -> str:
    return build_query(f"""
    SELECT source_id, source_name, item, {to_reais(DAILY_RATE)} AS {measure}, loaded_at
    FROM lines WHERE ledger = '{ledger}'""")


RAW_EXPENSES = _build_raw_query("expenses")
RAW_REVENUES = _build_raw_query("revenues")
TRUSTED_EXPENSES = _build_trusted_query("expenses", "spent")
TRUSTED_REVENUES = _build_trusted_query("revenues", "collected")
FX_RATES = build_query("SELECT pair, quote_date, rate, response_id FROM fx_rates")
CONSOLIDATED = build_query("SELECT * FROM consolidated")
DEDUPLICATED_RAW = build_query("SELECT DISTINCT * FROM raw")
