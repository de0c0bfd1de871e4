"""Schemas for the four file types in a quarterly release.

``num`` holds reported figures, ``pre`` the statement lines that present them, ``sub`` the filings
and ``tag`` the metric definitions. ``adsh``, the accession number, identifies a filing.
"""

from collections.abc import Mapping

AMOUNT_TYPE = "decimal(28,4)"
TOTAL = "decimal(38,4)"

# Partition column of the loaded tables. Holds the row's source release, such as "2023q4".
QUARTER_COLUMN = "dataset_quarter"

COLUMN_TYPES = {
    "num": {
        "adsh": "string",
        "tag": "string",
        "version": "string",
        "ddate": "date",
        "qtrs": "int",
        "uom": "string",
        "segments": "string",
        "coreg": "string",
        "value": AMOUNT_TYPE,
        "footnote": "string",
    },
    "pre": {
        "adsh": "string",
        "report": "int",
        "line": "int",
        "stmt": "string",
        "inpth": "string",
        "rfile": "string",
        "tag": "string",
        "version": "string",
        "plabel": "string",
        "negating": "string",
    },
    "sub": {
        "adsh": "string",
        "cik": "bigint",
        "name": "string",
        "sic": "int",
        "countryba": "string",
        "former": "string",
        "fye": "string",
        "form": "string",
        "period": "date",
        "fy": "int",
        "fp": "string",
        "filed": "date",
        "accepted": "timestamp",
        "aciks": "string",
    },
    "tag": {
        "tag": "string",
        "version": "string",
        "custom": "string",
        "abstract": "string",
        "datatype": "string",
        "iord": "string",
        "crdr": "string",
        "tlabel": "string",
        "doc": "string",
    },
}

TABLE_KINDS = tuple(COLUMN_TYPES)
FILE_NAMES = {kind: f"{kind}.txt" for kind in TABLE_KINDS}

# Columns required by the models, in the expected order.
REQUIRED_COLUMNS = {
    "num": tuple(COLUMN_TYPES["num"]),
    "pre": ("adsh", "report", "line", "stmt", "tag", "version", "plabel"),
    "sub": ("adsh", "cik", "name", "sic"),
    "tag": ("tag", "version"),
}

# Fact table name for each statement code that has one.
FACT_TABLE_NAMES = {
    "BS": "fact_balance_sheet",
    "IS": "fact_income_statement",
    "CF": "fact_cashflow",
}
STATEMENTS = tuple(FACT_TABLE_NAMES)
FACT_TYPES = {
    "adsh": "string",
    "tag": "string",
    "value": AMOUNT_TYPE,
    "stmt": "string",
    "plabel": "string",
}
FACT_COLUMNS = tuple(FACT_TYPES)

# A correction replaces all rows with the same key: a filing, or one version of a tag.
CORRECTION_KEYS = {
    "num": ["adsh"],
    "pre": ["adsh"],
    "sub": ["adsh"],
    "tag": ["tag", "version"],
}

# Natural key of a figure.
FIGURE_KEY = ("adsh", "tag", "version", "ddate", "qtrs", "uom", "segments", "coreg")

# A figure refers to a point in time (0) or covers one to four quarters.
ACCEPTED_QTRS = (0, 1, 2, 3, 4)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to Spark SQL types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
