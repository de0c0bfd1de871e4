"""Plain Python reference parsers for the file tables, used to verify the Spark readers."""

import io
import json
import re
import zipfile
import zlib
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq

from filinglake.sources.dataset import table_path

ARCHIVE_MEMBERS = ["num.txt", "pre.txt", "sub.txt", "tag.txt"]


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def read_landed_files(data_dir: str) -> list[dict]:
    return [
        file
        for file in read_rows(data_dir, "landing_files")
        if file["file_name"] in ARCHIVE_MEMBERS
    ]


def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {name: archive.read(name) for name in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error):
        return None


def read_archived_files(data_dir: str) -> list[dict]:
    """Extract the four members of each valid archive, in the same format as landed files."""
    return [
        {**archive, "file_name": name, "content": members[name]}
        for archive in read_rows(data_dir, "quarter_archives")
        if (members := unzip(archive["content"]))
        and set(ARCHIVE_MEMBERS) <= set(members)
        for name in ARCHIVE_MEMBERS
    ]


def decode(line: bytes) -> str:
    return line.decode("utf-8", errors="replace")


def get_header_line(file: dict) -> str:
    return decode(re.split(rb"\r?\n", file["content"], maxsplit=1)[0]).removeprefix(
        "\ufeff"
    )


def header(file: dict) -> list[str]:
    return get_header_line(file).split("\t") if get_header_line(file) else []


def get_numbered_lines(file: dict) -> list[tuple[int, bytes]]:
    lines = enumerate(re.split(rb"\r?\n", file["content"]), start=1)
    return [
        (line_number, line) for line_number, line in lines if line_number > 1 and line
    ]


def records(file: dict) -> list[dict[str, str]]:
    """Parse each data line into a dict of its non-empty fields, keyed by column name."""
    column_names = header(file)
    return [
        {
            name: text
            for name, text in zip(column_names, decode(line).split("\t"), strict=False)
            if text
        }
        for _, line in get_numbered_lines(file)
    ]


def table_name(file: dict) -> str:
    return "raw_" + file["file_name"].removesuffix(".txt")


def as_date(text) -> date | None:
    if not isinstance(text, str) or not re.fullmatch("[0-9]{8}", text):
        return None
    try:
        return datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def as_int(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def as_amount(text: str) -> Decimal | None:
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    fraction = text.partition(".")[2].rstrip("0")
    return (
        Decimal(text)
        if len(fraction) <= 4 and abs(int(Decimal(text))) < 10**24
        else None
    )


def documents(content: str) -> list[dict] | None:
    """Parse the documents in a JSON file, or return ``None`` if it is malformed."""
    try:
        parsed = json.loads(content, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    items = parsed if isinstance(parsed, list) else [parsed]
    return items if all(isinstance(item, dict) for item in items) else None


def member(obj, key: str, *allowed_types: type):
    """Return a JSON object's value for ``key`` if it has an allowed type, otherwise ``None``."""
    value = obj.get(key) if isinstance(obj, dict) else None
    return value if type(value) in allowed_types else None
