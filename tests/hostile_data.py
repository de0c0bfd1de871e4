"""Generate a small synthetic dataset that covers the edge cases the table schemas allow.

Values are drawn from small pools, so ties, duplicates and key collisions are common. Nullable
columns often contain nulls, and the data is skewed: one filing and one company each account for
a third of the rows in their tables.
"""

import calendar
import json
import random
import zipfile
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from filinglake.schemas import COLUMN_TYPES
from tests.builders import DEFAULT_TIMESTAMP, make_zip_bytes

QUARTERS = ["2022q4", "2023q1", "2023q3", "2023q4", "2024q1"]
PERIODS = [
    date(year, month, calendar.monthrange(year, month)[1])
    for year in (2021, 2022, 2023)
    for month in (2, 5, 8, 11)
]
BALANCE_TAGS = [
    "Assets",
    "AssetsCurrent",
    "Cash",
    "Liabilities",
    "LiabilitiesCurrent",
    "Equity",
]
INCOME_TAGS = ["Revenues", "CostOfRevenue", "NetIncome"]
CASH_TAGS = [
    "OperatingCashFlow",
    "InvestingCashFlow",
    "FinancingCashFlow",
    "CashChange",
]
TAGS = [*BALANCE_TAGS, *INCOME_TAGS, *CASH_TAGS, "assets", "Own tag ", ""]
VALUES = [
    "0",
    "1",
    "-1",
    "2",
    "100",
    "-100",
    "10000",
    "0.0001",
    "-2.5",
    "98765432109876543.2101",
]
NAMES = [
    "Crabapple Co",
    '#1 APPLE, "Inc"',
    "O'Mü MUTUAL Inc",
    "a\\xq",
    " apple\r\npie ",
    "",
]
LABELS = [
    "Total",
    " total ",
    "TOTAL",
    "Ünï 📎",
    'say "a, b"',
    "two\nlines",
    "\\",
    " ",
    "",
]
SEGMENTS = [
    "Region=East;",
    "Region=West;",
    "Region= ;",
    "Line=A;Region=East;",
    "Region=;",
    "",
]
FORMS = [
    "10-K",
    "10-K",
    "10-K",
    "10-Q",
    "10-Q",
    "10-Q",
    "10-K/A",
    "10-Q/A",
    "10-K/A/A",
    "10-k",
]
MALFORMED_VALUES = {
    "date": [
        "20230231",
        "2023-12-31",
        "20231231 ",
        "2023123",
        "",
        "٢٠٢٣١٢٣١",
        "20240229",
    ],
    "int": [
        "1.0",
        "+1",
        " 1",
        "1\n",
        "2147483648",
        "-2147483648",
        "007",
        "-0",
        "",
        "-",
    ],
    "bigint": ["9223372036854775808", "9223372036854775807", "1e3", "01"],
    "decimal": [
        "1,250.00",
        "1.",
        ".5",
        "1e2",
        "1.23456",
        "1.230000",
        "9" * 24,
        "9" * 25,
        "NaN",
    ],
    "timestamp": [
        "2023-02-30 10:00:00",
        "2023-03-12 02:30:00",
        "2023-01-01T10:00:00",
        "20230101",
    ],
}


def generate_adversarial_tables(
    seed: int, n_filings: int = 150
) -> dict[str, list[dict]]:
    """Generate rows for every table in a dataset, keyed by table name."""
    rng = random.Random(seed)
    sub = [_generate_filing(rng, number) for number in range(n_filings)]
    filings = [*sub, _generate_filing(rng, n_filings)]
    base = {
        "sub": sub,
        "num": [row for filing in filings for row in _generate_figures(rng, filing)],
        "pre": [
            row for filing in filings for row in _generate_statement_lines(rng, filing)
        ],
        "tag": _generate_tag_definitions(rng),
    }
    base["num"] += [
        _generate_hot_key_figure(rng, sub[0]) for _ in range(len(base["num"]) // 2)
    ]
    tables = {f"base_{kind}": _add_duplicates(rng, rows) for kind, rows in base.items()}
    raw_tables = {
        kind: _generate_raw_load(rng, kind, rows) for kind, rows in base.items()
    }
    tables.update({f"raw_{kind}": rows for kind, rows in raw_tables.items()})
    releases = [_generate_release_files(rng, raw_tables) for _ in range(12)]
    tables["landing_files"] = _generate_landing_files(rng, releases)
    tables["quarter_archives"] = _archives(rng, releases)
    tables["json_files"] = _generate_json_files(rng)
    return tables


def _inject_nulls(
    rng: random.Random, row: dict, *protected_columns: str, rate: float = 0.04
) -> dict:
    return {
        name: (
            value
            if name in (*protected_columns, "dataset_quarter") or rng.random() > rate
            else None
        )
        for name, value in row.items()
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_filing(rng: random.Random, number: int) -> dict:
    period = rng.choice(PERIODS) - timedelta(days=rng.choice([0] * 9 + [3]))
    filed = period + timedelta(days=rng.choice([-2, 30, 31, 45, 400]))
    midnight = datetime(filed.year, filed.month, filed.day, tzinfo=timezone.utc)
    coregistrant_ciks = [str(rng.randrange(60)), "007", "x1", "-3", "", "1" * 19]
    row = {
        "adsh": f"filing-{number}",
        "cik": 1 if number % 3 == 0 else rng.randrange(2, 12),
        "name": rng.choice(NAMES),
        "sic": rng.choice([-5, 999, 1000, 1000, 1000, 1999, 7000]),
        "form": rng.choice(FORMS),
        "period": period,
        "fy": period.year,
        "filed": filed,
        "accepted": midnight + timedelta(hours=rng.choice([0, 23])),
        "aciks": (
            " ".join(rng.choices(coregistrant_ciks, k=2))
            if rng.random() < 0.1
            else None
        ),
        "dataset_quarter": rng.choice(QUARTERS),
    }
    return row if number == 0 else _inject_nulls(rng, row, "adsh")


def _generate_figures(rng: random.Random, filing: dict) -> list[dict]:
    def make_figure(tag: str, qtrs: int) -> dict:
        is_loss = tag == "NetIncome" and rng.random() < 0.7
        row = {
            "adsh": filing["adsh"],
            "tag": tag,
            "version": rng.choice(["gaap/2023"] * 6 + ["gaap/1999", filing["adsh"]]),
            "ddate": rng.choice([filing["period"]] * 4 + [rng.choice(PERIODS)]),
            "qtrs": rng.choice([qtrs] * 20 + [-1, 5]),
            "uom": rng.choice(["USD"] * 15 + ["usd", "EUR"]),
            "segments": rng.choice([None] * 40 + SEGMENTS),
            "coreg": rng.choice([None] * 30 + ["Subsidiary", ""]),
            "value": Decimal("-1" if is_loss else rng.choice(VALUES)),
            "footnote": rng.choice([None, None, "", "nan"]),
            "dataset_quarter": rng.choice([filing["dataset_quarter"]] * 20 + QUARTERS),
        }
        return _inject_nulls(rng, row, rate=0.015)

    measures = [
        (tag, qtrs)
        for tag in TAGS
        for qtrs in ([0, 0] if tag in BALANCE_TAGS else [1, 2, 3, 4])
    ]
    return (
        [make_figure(*measure) for measure in measures] if rng.random() < 0.95 else []
    )


def _generate_hot_key_figure(rng: random.Random, filing: dict) -> dict:
    """Generate a figure that is equally likely to be a random holding or a fixed duplicate row."""
    is_duplicate = rng.random() < 0.5
    return {
        "adsh": filing["adsh"],
        "tag": "Holding",
        "version": "gaap/2023",
        "ddate": filing["period"],
        "qtrs": 0,
        "uom": "USD",
        "segments": None if is_duplicate else f"Holding={rng.randrange(500)};",
        "value": Decimal(7 if is_duplicate else rng.randrange(50)),
        "dataset_quarter": "2023q4",
    }


def _generate_statement_lines(rng: random.Random, filing: dict) -> list[dict]:
    def make_line(tag: str, stmt: str) -> dict:
        return {
            "adsh": filing["adsh"],
            "report": rng.randrange(2),
            "line": rng.randrange(2),
            "stmt": stmt,
            "tag": tag,
            "version": rng.choice(["gaap/2023"] * 6 + [filing["adsh"]]),
            "plabel": rng.choice(LABELS),
            "dataset_quarter": rng.choice([filing["dataset_quarter"]] * 20 + QUARTERS),
        }

    if filing["adsh"] == "filing-0":
        return [
            make_line("Holding", "BS"),
            make_line("Assets", "BS"),
            make_line("Cash", "CF"),
        ]
    statements = ["BS", "BS", "IS", "CF", "EQ", "bs", "BS "]
    presented_tags = rng.choices([*TAGS, "Heading"], k=rng.randrange(10))
    return [
        _inject_nulls(rng, make_line(tag, rng.choice(statements)))
        for tag in presented_tags
    ]


def _generate_tag_definitions(rng: random.Random) -> list[dict]:
    def make_definition(tag: str, version: str, quarter: str) -> dict:
        row = {
            "tag": tag,
            "version": version,
            "custom": "0" if version.startswith("gaap") else "1",
            "datatype": "monetary",
            "iord": "I" if tag in BALANCE_TAGS else "D",
            "tlabel": rng.choice(LABELS),
            "doc": rng.choice(LABELS),
            "dataset_quarter": quarter,
        }
        return _inject_nulls(rng, row, "tag", "version", rate=0.2)

    return [
        make_definition(tag, version, quarter)
        for tag in TAGS[1:]
        for version in ("gaap/2023", "filing-1", "filing-2")
        for quarter in rng.sample(QUARTERS, rng.randrange(4))
    ]


def _generate_raw_load(rng: random.Random, kind: str, rows: list[dict]) -> list[dict]:
    def format_value(value, data_type: str) -> str | None:
        if data_type != "string" and rng.random() < 0.08:
            return rng.choice(MALFORMED_VALUES[data_type.partition("(")[0]])
        formats = {"date": "%Y%m%d", "timestamp": "%Y-%m-%d %H:%M:%S"}
        return None if value is None else format(value, formats.get(data_type, ""))

    def to_raw_row(row: dict) -> dict:
        fields = {
            name: format_value(row.get(name), type_)
            for name, type_ in COLUMN_TYPES[kind].items()
        }
        return {
            **fields,
            "adsh": rng.choice([fields.get("adsh")] * 8 + [None, "new-1", "new-2"]),
            "dataset_quarter": rng.choice(["2023q4", "2024q2"]),
            "loaded_at": DEFAULT_TIMESTAMP
            + timedelta(minutes=rng.choice([0, 50, 70]), microseconds=7),
        }

    reloaded = [
        row for row in rows if not (row.get("adsh") or "").endswith(("3", "4", "5"))
    ]
    raw_rows = [
        to_raw_row(row) for row in rng.choices(reloaded, k=min(1500, 2 * len(reloaded)))
    ]
    header_as_data = {
        **{name: name for name in COLUMN_TYPES[kind]},
        "dataset_quarter": "2023q1",
    }
    return [*_add_duplicates(rng, raw_rows), header_as_data]


def _generate_release_files(
    rng: random.Random, raw_tables: dict[str, list[dict]]
) -> dict[str, bytes]:
    """Generate four TSV files with shuffled, missing and unknown columns and corrupt lines."""
    corrupt_bytes = [
        b"\xff",
        b"\xe2\x82",
        b"\xf0\x9f",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b'"',
        b"\r",
        b"\t",
    ]
    files = {}
    for kind, rows in raw_tables.items():
        columns = list(COLUMN_TYPES[kind])
        if rng.random() < 0.5:
            columns = rng.sample(columns, len(columns) - rng.randrange(2))
            columns += rng.sample(
                ["dcml", "Odd name.x", "path", "TAG", ""], rng.randrange(3)
            )
        lines = ["\t".join(columns).encode()]
        for row in rng.choices(rows, k=rng.choice([0, 60, 60, 60])):
            fields = [(row.get(column, "x") or "").encode() for column in columns]
            if rng.random() < 0.2:
                fields[rng.randrange(len(fields))] += rng.choice(corrupt_bytes)
            lines.append(b"\t".join(fields[: rng.choice([0, 3, *[len(fields)] * 12])]))
        line_ending = rng.choice([b"\n", b"\r\n"])
        files[f"{kind}.txt"] = line_ending.join(lines) + rng.choice([line_ending, b""])
    return files


def _generate_landing_files(
    rng: random.Random, releases: list[dict[str, bytes]]
) -> list[dict]:
    edge_case_files = {
        "num.txt": b"",
        "pre.txt": b"\na\tb\n",
        "sub.txt": b"\r\n",
        "num.txt.tmp": b"a\nb",
    }
    return [
        {
            "path": f"landing/{quarter}/{number}/{name}",
            "dataset_quarter": quarter,
            "file_name": name,
            "content": content,
        }
        for number, files in enumerate([*releases, releases[0], edge_case_files])
        for quarter in [rng.choice(QUARTERS[2:])]
        for name, content in files.items()
    ]


def _archives(rng: random.Random, releases: list[dict[str, bytes]]) -> list[dict]:
    files = releases[0]
    valid_zips = [make_zip_bytes(release) for release in releases]
    valid_zips += [
        valid_zips[0],
        make_zip_bytes({**files, "readme.htm": b"hello", "old/num.txt": b"a\nb\n"}),
    ]
    uncompressed = make_zip_bytes(
        {**files, "readme.htm": b"intact text"}, zipfile.ZIP_STORED
    )
    invalid_zips = [
        b"",
        b"",
        valid_zips[0][:-30],
        uncompressed.replace(b"intact text", b"intact test"),
        make_zip_bytes({}),
        make_zip_bytes(
            {"num.txt": b"", "PRE.TXT": b"", "old/sub.txt": b"", "tag.txt": b""}
        ),
    ]
    quarter_zips = [(rng.choice(QUARTERS[1:4]), content) for content in valid_zips]
    quarter_zips += zip(["2023q4", "2024q1"] * 3, invalid_zips, strict=True)
    return [
        {
            "path": f"archives/{number}/{quarter}.zip",
            "dataset_quarter": quarter,
            "content": content,
        }
        for number, (quarter, content) in enumerate(quarter_zips)
    ]


def _generate_json_files(rng: random.Random) -> list[dict]:
    def drop_or_null_fields(fields: dict) -> dict:
        present = {name: value for name, value in fields.items() if rng.random() > 0.05}
        return _inject_nulls(rng, present)

    def make_figure() -> dict:
        fields = {
            "tag": rng.choice(TAGS),
            "plabel": rng.choice(LABELS),
            "ddate": rng.choice(MALFORMED_VALUES["date"]),
            "qtrs": rng.choice([0, 4, -1, "1", 2**40]),
            "uom": "USD",
            "value": rng.choice(
                [0, -2.5, 1e16, 10**23, 10**30, 0.0001, "n/a", "12", True]
            ),
        }
        return drop_or_null_fields(fields)

    def make_statement() -> dict:
        figures = [make_figure() for _ in range(rng.randrange(5))]
        return drop_or_null_fields(
            {"stmt": rng.choice(["BS", "IS", "CF", "bs", "EQ"]), "figures": figures}
        )

    def make_document() -> dict:
        fields = {
            "adsh": rng.choice(["filing-1", "filing-2", 7]),
            "cik": rng.choice([1, 2**40, "3", 1.5, True, 10**20]),
            "name": rng.choice([*NAMES, {"first": "x"}]),
            "form": rng.choice([*FORMS, ["10-K"]]),
            "unknown": {"kept": [1, None]},
            "statements": [make_statement() for _ in range(rng.randrange(4))],
        }
        return drop_or_null_fields(fields)

    payloads = [make_document() for _ in range(25)] + [
        [make_document() for _ in range(n)] for n in range(6)
    ]
    texts = [
        json.dumps(
            payload, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )
        for payload in payloads
    ]
    high_precision_json = '{"statements": [{"stmt": "BS", "figures": [{"value": 98765432109876543.2101}, 3]}]}'
    texts += [high_precision_json, "{}", ' \n{"adsh": "first", "adsh": "last"}\n']
    texts += [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "<html>",
        "[{}, 1]",
        "[{}, null]",
        "[[{}]]",
    ]
    texts += [
        texts[-20][:-2],
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"cik": NaN}',
        "{'a': 1}",
    ]
    return [
        {
            "path": f"json/{number}.json",
            "dataset_quarter": rng.choice(QUARTERS),
            "content": text,
        }
        for number, text in enumerate(texts)
    ]
