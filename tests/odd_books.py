"""Generate random input tables in which almost every row is an edge case.

All data is synthetic. The mojibake and corrupt files are intentional.
"""

import random
from datetime import date, timedelta

from erario import LEDGERS
from tests.building import make_export_file, load, make_raw_line, make_response

SOURCE_IDS = [
    "001",
    "001",
    "1",
    "002",
    "003",
    "004",
    "005",
    "006",
    "007",
    "",
    " 001",
    "x1",
    "٣",
]
SOURCE_NAMES = [
    *["TESOURO", "TESOURO", "Tesouro", "TESOURO ", "TESUORO", "FUNDO - SALDO", "FUNDO"],
    *[
        "DOAÇÃO",
        "DOACAO",
        "DOAÃ\x87Ã\x83O",
        "DOA��O",
        "",
        " ",
        "A",
        "AB",
        "😀",
        "￮",
        "ÁGUA",
    ],
]
MALFORMED_LABELS = [
    None,
    "",
    "001",
    "001-TESOURO",
    " - ",
    "008 - ",
    "009 - - X",
    "010\n - Y",
]
ITEMS = [
    *["OBRAS"] * 12,
    *["SALÁRIOS"] * 6,
    *[
        "SUBTOTAL",
        "SUBTOTAL",
        "SUBTOTAL DA FONTE",
        "Subtotal",
        " total geral",
        "PERDA TOTAL",
    ],
    *[
        "TOTALIZADOR",
        "total\n",
        "OBRA",
        "obras",
        " OBRAS  ",
        "OBRAS 1",
        "OBRAS 2",
        "OBRA 1",
    ],
    *[
        None,
        "",
        "  ",
        "\t",
        "NA",
        "SALÃ\x81RIOS",
        "SAL�RIOS",
        "Ã©ç",
        "Ã©€",
        'TUBO 3/4"',
        "A,B",
    ],
    *[
        "DUAS\nLINHAS",
        "DUAS\r\nLINHAS",
        "SEDE\\ANEXO",
        "LONGO " * 500,
        "LONGO " * 499 + "LONGA",
    ],
]
AMOUNTS = [
    *[" 1,00 ", "1,00", " 2,00 ", " 0,00 ", " 0,01 ", " -1,00 ", " 10,00 ", " -10,00 "],
    *[
        None,
        "",
        "   ",
        "NaN",
        "(5,00)",
        "1e3",
        "1.5",
        "1,234.56",
        "\xa01.000,00\xa0",
        "\t+3,5",
    ],
    *[
        ",5",
        "5,",
        "-,005",
        "0,005",
        "1,2,3",
        "- 1",
        "1 000,00",
        ".",
        ",",
        "9" * 24 + ",00",
    ],
    *[
        "9.999.999.999.999.999,99",
        "9.999.999.999.999.999,995",
        "123.456.789.012.345,67",
    ],
]
MONTHS = [f"2022-{month:02d}" for month in (9, 10, 11, 12)] + [
    "2023-01",
    "2023-02",
    "2023-11",
]
EXPORT_TIMES = [
    *["2021-12-31 23:59:59.999999", "2022-01-01", "2022-12-31 23:00", "2023-01-01"],
    *["2023-01-01 01:00", "2023-06-30 12:00:00.5", "2024-02-01"],
]
LOAD_TIMES = [
    *[
        "1969-12-31 23:59:59.5",
        "2022-11-30 23:59:59.999999",
        "2022-12-01",
        "2022-12-31 23:30",
    ],
    *[
        "2023-01-01 00:30",
        "2023-03-10 01:00",
        "2023-06-30 12:00:00.25",
        "2023-07-01",
        "2024-01-02",
    ],
]


def _generate_record(rng: random.Random) -> tuple:
    source_index = rng.randrange(len(SOURCE_NAMES))
    label = rng.choice(
        [
            "001 - TESOURO",
            f"{SOURCE_IDS[source_index % len(SOURCE_IDS)]} - {SOURCE_NAMES[source_index]}",
            f"{SOURCE_IDS[source_index % len(SOURCE_IDS)]} - {SOURCE_NAMES[source_index]}",
            f"{rng.randrange(20, 140):03d} - FONTE {rng.randrange(120)}",
            rng.choice(MALFORMED_LABELS),
        ]
    )
    valid_amount = f" {rng.randrange(300)},{rng.randrange(100):02d} "
    return label, rng.choice(ITEMS), rng.choice([valid_amount, rng.choice(AMOUNTS)])


def _generate_loads_and_lines(rng: random.Random) -> dict[str, list]:
    tables = {"export_loads": [], "raw_expenses": [], "raw_revenues": []}
    for load_id in range(-3, 150):
        ledger, other_ledger = rng.sample(["expenses", "revenues"], 2)
        month = rng.choice(MONTHS) if load_id else "2020-05"
        if rng.random() < 0.93:
            unit_id = rng.choice([1, 2, 3, 5, 8, 99])
            tables["export_loads"].append(
                load(load_id, ledger, unit_id, month, rng.choice(EXPORT_TIMES))
            )
        line_numbers = [
            n for n in range(1, rng.choice([1, 3, 9, 16, 70])) if rng.random() < 0.9
        ]
        line_numbers += rng.choice(
            [[], [], [], [0, -70], [2**31 - 1, 16_383, 16_384, 40_000]]
        )
        for table in [ledger] if rng.random() < 0.9 else [ledger, other_ledger]:
            for line_no in line_numbers:
                row = make_raw_line(
                    load_id, line_no, *_generate_record(rng), rng.choice(LOAD_TIMES)
                )
                tables[f"raw_{table}"] += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _format_csv_field(value: str | None, rng: random.Random) -> str:
    if value is None:
        return ""
    if rng.random() < 0.1 or any(char in value for char in ",\r\n"):
        return '"' + value.replace('"', '""') + '"'
    return value


def _generate_file_content(headers: tuple[str, ...], rng: random.Random) -> bytes:
    column_order = rng.sample(range(3), 3) + rng.choice([[], [], [3], [1]])
    records = [(*headers, "")] + [
        (*_generate_record(rng), "") for _ in range(rng.randrange(14))
    ]
    records += rng.choice(
        [[], [(None, "TOTAL", " 1,00 ", "")], [(None, "TOTAL", " 0,00 ", "")]]
    )
    lines = [
        ",".join(_format_csv_field(record[i], rng) for i in column_order)
        for record in records
    ]
    for _ in range(rng.choice([0, 0, 1, 2])):
        malformed_line = rng.choice(
            ["", "", " ", ",,,,,", "solo", '""', '"a"b,c"d,"e""f"g']
        )
        lines.insert(rng.randrange(len(lines) + 1), malformed_line)
    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(lines) + rng.choice(["", line_ending, line_ending * 2])
    content = text.encode(rng.choice(["latin-1", "latin-1", "utf-8"]), "replace")
    if rng.random() < 0.2:
        content = content[: rng.randrange(len(content))].rstrip(b"\r")
    return content


def _generate_export_files(rng: random.Random) -> list:
    contents = [
        b"",
        b"\r\n\n",
        b"<html>\n<body>error</body>\n</html>",
        bytes(range(256)),
    ]
    files = []
    for file_id in range(1, 90):
        ledger = rng.choice(LEDGERS)
        is_new = rng.random() < 0.8
        contents.append(
            _generate_file_content(ledger.headers, rng)
            if is_new
            else rng.choice(contents)
        )
        content = contents[file_id % 4] if file_id < 9 else contents[-1]
        month = rng.choice([*MONTHS, "2024-01"])
        files.append(
            make_export_file(
                file_id,
                ledger.name,
                content,
                rng.choice([1, 2, 4]),
                month,
                rng.choice(EXPORT_TIMES),
            )
        )
    return files


def _generate_fx_responses(rng: random.Random) -> list:
    bids = [
        "5.1",
        5.25,
        "4.99995",
        "0.00004",
        "0.00005",
        999999.99995,
        "",
        None,
        "n/d",
        "-5",
        "5,1",
    ]
    bids += ["1e1", True, 6]
    bodies = [[{"bid": "1"}, {"bid": bid}] for bid in bids]
    bodies += [
        None,
        "",
        "[]",
        "[",
        '{"bid":"5"}',
        '[{"bid":"5"}] x',
        '[{"bid":5},7]',
        '[7,{"bid":5e0}]',
    ]
    quote = {"bid": "5.17655", "ask": 5.2, "high": "n/d", "low": "0.5"}
    responses = [
        make_response(1, [quote]),
        make_response(2, "[]", fetched_at="2022-07-01"),
    ]
    for response_id in range(3, 200):
        day = date(2022, 10, 20) + timedelta(days=rng.randrange(25) * 3)
        responses.append(
            make_response(
                response_id,
                rng.choice(bodies),
                day.isoformat(),
                rng.choice(["2023-01-01", "2023-01-02"]),
                rng.choice([200, 200, 200, 500, None]),
                rng.choice(["USD-BRL", "EUR-BRL", "usd-brl"]),
            )
        )
    return responses


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    parents = {1: None, 2: 1, 3: 3, 4: 3, 5: 6, 6: 7, 7: 5, 8: 9, 9: 7, 10: 404, 11: 2}
    units = [
        (unit_id, parent_id, f"UNIDADE {unit_id}", rng.choice(["agency", "fund", None]))
        for unit_id, parent_id in parents.items()
    ]
    return {
        **_generate_loads_and_lines(rng),
        "export_files": _generate_export_files(rng),
        "fx_responses": _generate_fx_responses(rng),
        "budget_units": units,
    }
