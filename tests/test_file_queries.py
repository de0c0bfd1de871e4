"""Tests for the archive, text file and JSON queries against pure-Python reference parsers."""

from collections import Counter, defaultdict
from decimal import Decimal, localcontext

from filinglake.queries import documents, loading, streams
from filinglake.schemas import REQUIRED_COLUMNS
from tests import brute_force as plain
from tests.comparing import assert_same_rows


def test_archive_extract(spark, dataset):
    expected = [
        (
            file["path"],
            file["dataset_quarter"],
            file["file_name"],
            plain.get_header_line(file),
        )
        + (line_number, plain.decode(line))
        for file in plain.read_archived_files(dataset)
        for line_number, line in plain.get_numbered_lines(file)
    ]
    assert_same_rows(loading.archive_extract(spark, dataset), expected)


def test_archive_validation(spark, dataset):
    archives = plain.read_rows(dataset, "quarter_archives")
    expected = []
    for archive in archives:
        members = plain.unzip(archive["content"])
        if members is None:
            validation = ("unreadable", None, None)
        else:
            missing = ",".join(
                name for name in plain.ARCHIVE_MEMBERS if name not in members
            )
            n_extra = len(set(members) - set(plain.ARCHIVE_MEMBERS))
            validation = ("incomplete" if missing else "ok", missing or None, n_extra)
        first_path = min(
            other["path"]
            for other in archives
            if other["content"] == archive["content"]
        )
        duplicate_of = None if first_path == archive["path"] else first_path
        expected.append(
            (archive["path"], archive["dataset_quarter"], *validation, duplicate_of)
        )
    assert_same_rows(loading.archive_validation(spark, dataset), expected)


def test_quarter_ingest(spark, dataset):
    columns = defaultdict(set)
    rows = defaultdict(list)
    for file in plain.read_archived_files(dataset):
        if file["dataset_quarter"] == "2023q4":
            columns[plain.table_name(file)].update(plain.header(file))
            rows[plain.table_name(file)] += plain.records(file)
    expected = [
        (
            table,
            name,
            len(rows[table]),
            len(non_null_values),
            sum(map(len, non_null_values)),
        )
        for table in columns
        for name in columns[table]
        for non_null_values in [[row[name] for row in rows[table] if name in row]]
    ]
    assert_same_rows(loading.quarter_ingest(spark, dataset), expected)


def test_backfill_resume(spark, dataset):
    n_archives, n_rows = Counter(), Counter()
    for file in plain.read_archived_files(dataset):
        key = file["dataset_quarter"], plain.table_name(file)
        n_archives[key] += 1
        n_rows[key] += len(plain.get_numbered_lines(file))
    interrupted_quarter, _ = max(n_archives)
    expected = [
        (*key, n_archives[key], n_rows[key], 2 if key[0] == interrupted_quarter else 1)
        for key in n_archives
    ]
    assert_same_rows(loading.backfill_resume(spark, dataset), expected)


def test_archives_to_marts(spark, dataset):
    parsers_by_file = {
        "num.txt": {
            "ddate": plain.as_date,
            "qtrs": plain.as_int,
            "value": plain.as_amount,
        },
        "pre.txt": {"report": plain.as_int, "line": plain.as_int},
    }
    valid_rows = defaultdict(lambda: defaultdict(list))
    for file in plain.read_archived_files(dataset):
        parsers = parsers_by_file.get(file["file_name"], {})
        for row in plain.records(file):
            is_castable = all(
                parsers[name](row[name]) is not None for name in parsers if name in row
            )
            if is_castable and "adsh" in row and "tag" in row:
                valid_rows[file["file_name"]][row["adsh"], row["tag"]].append(row)
    facts = [
        (*join_key, Decimal(num_row.get("value", -1)), "BS", pre_row.get("plabel"))
        for join_key, num_rows in valid_rows["num.txt"].items()
        for num_row in num_rows
        for pre_row in valid_rows["pre.txt"][join_key]
        if pre_row.get("stmt") == "BS"
    ]
    with localcontext(prec=38):
        totals = Counter()
        for adsh, _, value, *_ in facts:
            totals[adsh] += value
        expected = [
            (*fact, total, float(100 * fact[2] / total) if total else None)
            for fact in facts
            for total in [totals[fact[0]]]
        ]
    assert expected
    assert_same_rows(loading.archives_to_marts(spark, dataset), expected)


def test_raw_load(spark, dataset):
    n_files, rows = Counter(), defaultdict(list)
    for file in plain.read_landed_files(dataset):
        key = file["dataset_quarter"], plain.table_name(file)
        n_files[key] += 1
        rows[key] += plain.records(file)

    def count_distinct(key: tuple, column: str) -> int:
        return len({row[column] for row in rows[key] if column in row})

    expected = [
        (
            *key,
            n_files[key],
            len(rows[key]),
            count_distinct(key, "adsh"),
            count_distinct(key, "tag"),
        )
        for key in n_files
    ]
    assert_same_rows(loading.raw_load(spark, dataset), expected)


def test_incremental_load(spark, dataset):
    expected = [
        (file["path"], file["dataset_quarter"], *map(row.get, REQUIRED_COLUMNS["pre"]))
        for file in plain.read_landed_files(dataset)
        if file["file_name"] == "pre.txt"
        for row in plain.records(file)
    ]
    assert_same_rows(streams.incremental_load(spark, dataset), expected)


def test_tsv_scan(spark, dataset):
    columns = REQUIRED_COLUMNS["num"]
    rows_by_path = {
        file["path"]: plain.records(file)
        for file in plain.read_landed_files(dataset)
        if file["file_name"] == "num.txt"
    }
    expected = [
        (path, *map(row.get, columns))
        for path in rows_by_path
        for row in rows_by_path[path]
    ]
    assert_same_rows(loading.tsv_scan(spark, dataset), expected)


def test_counts_nulls_per_file_including_empty_files(spark, dataset):
    expected = [
        (file["path"], len(rows), name, sum(name not in row for row in rows))
        for file in plain.read_landed_files(dataset)
        for rows in [plain.records(file)]
        for name in REQUIRED_COLUMNS[file["file_name"][:3]]
    ]
    assert_same_rows(loading.tsv_empty_as_null(spark, dataset), expected)


def test_counts_and_lists_ragged_and_invalid_utf8_rows(spark, dataset):
    expected_counts = []
    ragged_rows = []
    invalid_utf8_rows = []
    for file in plain.read_landed_files(dataset):
        file_key = file["path"], file["file_name"]
        n_columns = plain.get_header_line(file).count("\t") + 1
        counts = Counter()
        for line_number, line in plain.get_numbered_lines(file):
            text = plain.decode(line)
            fields = text.split("\t")
            is_invalid = text.encode() != line
            counts.update(
                all=1,
                short=len(fields) < n_columns,
                long=len(fields) > n_columns,
                bad=is_invalid,
            )
            if len(fields) != n_columns:
                dropped = (
                    "\t".join(fields[n_columns:]) if len(fields) > n_columns else None
                )
                ragged_rows.append(
                    (*file_key, line_number, n_columns, len(fields), dropped, text)
                )
            if is_invalid:
                invalid_utf8_rows.append(
                    (*file_key, line_number, text, line.hex().upper())
                )
        expected_counts.append(
            (*file_key, counts["all"], counts["short"], counts["long"], counts["bad"])
        )
    assert_same_rows(loading.load_counts(spark, dataset), expected_counts)
    assert_same_rows(loading.tsv_ragged_rows(spark, dataset), ragged_rows)
    assert_same_rows(loading.tsv_invalid_utf8(spark, dataset), invalid_utf8_rows)


def test_header_validation(spark, dataset):
    expected = []
    for file in plain.read_landed_files(dataset):
        columns, required = plain.header(file), list(
            REQUIRED_COLUMNS[file["file_name"][:3]]
        )
        missing = [name for name in required if name not in columns]
        extra = [name for name in columns if name not in required]
        violations = {
            "no_header": not columns,
            "missing": missing,
            "reordered": [name for name in columns if name in required] != required,
        }
        status = next(
            (status for status, applies in violations.items() if applies), "ok"
        )
        column_lists = (
            ",".join(names) if names else None for names in (missing, extra)
        )
        expected.append((file["path"], file["file_name"], status, *column_lists))
    assert_same_rows(loading.header_validation(spark, dataset), expected)


def _read_documents(dataset: str) -> list[tuple[dict, int, dict]]:
    return [
        (file, index, document)
        for file in plain.read_rows(dataset, "json_files")
        for index, document in enumerate(plain.documents(file["content"]) or [])
    ]


def _get_integer(json_object: dict, key: str, bits: int) -> int | None:
    number = plain.member(json_object, key, int)
    return number if number is not None and number.bit_length() < bits else None


def test_json_load(spark, dataset):
    expected = []
    for file, index, document in _read_documents(dataset):
        adsh, name, form = (
            plain.member(document, key, str) for key in ("adsh", "name", "form")
        )
        statements = plain.member(document, "statements", list) or []
        n_figures = sum(
            len(plain.member(statement, "figures", list) or [])
            for statement in statements
        )
        summary = (
            adsh,
            _get_integer(document, "cik", 64),
            name,
            form,
            len(statements),
            n_figures,
        )
        expected.append((file["path"], index, file["dataset_quarter"], *summary))
    assert_same_rows(documents.json_load(spark, dataset), expected)


def test_json_facts(spark, dataset):
    def parse_figure(figure) -> tuple:
        tag, plabel, ddate, uom = (
            plain.member(figure, key, str) for key in ("tag", "plabel", "ddate", "uom")
        )
        number = plain.member(figure, "value", int, Decimal)
        value = None if number is None else plain.as_amount(f"{Decimal(number):f}")
        return (
            tag,
            plabel,
            plain.as_date(ddate),
            _get_integer(figure, "qtrs", 32),
            uom,
            value,
        )

    expected = [
        (
            file["path"],
            plain.member(document, "adsh", str),
            _get_integer(document, "cik", 64),
        )
        + (statement["stmt"], *parse_figure(figure))
        for file, _, document in _read_documents(dataset)
        for statement in plain.member(document, "statements", list) or []
        if statement.get("stmt") in ("BS", "IS", "CF")
        for figure in plain.member(statement, "figures", list) or []
    ]
    assert_same_rows(documents.json_facts(spark, dataset), expected)


def test_json_scan(spark, dataset):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    type_counts = Counter(
        (file["dataset_quarter"], key, json_types.get(type(value), "number"))
        for file, _, document in _read_documents(dataset)
        for key, value in document.items()
    )
    assert_same_rows(
        documents.json_scan(spark, dataset),
        [(*key, n) for key, n in type_counts.items()],
    )
