"""Fuzz readers and writers with random and randomly corrupted input. All data is synthetic."""

import json
import random

import pytest

from filinglake.queries import documents, explorer, loading
from filinglake.queries.documents_sql import JSON_EXPORT
from filinglake.queries.explorer_sql import CSV_EXPORT
from tests import brute_force as plain
from tests.builders import make_release_files, write_dataset, make_zip_bytes
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of

BYTES = b'ab\t\t\n\n\r"\\ \x00\x80\x85\xa0\xbf\xc2\xe0\xed\xef\xf0\xf4\xff'
CHARACTERS = "ab,\"'\\#\r\n\t \x00\x1f\x85\u2028\ufeffü📎"
JSON_SYNTAX_BYTES = b'[]{},:"\\/0 \n'
DOCUMENT = json.dumps(
    [{"adsh": "A", "cik": -10, "statements": [{"figures": [{}, None]}]}, {}]
)


def corrupt_content(rng: random.Random, content: bytes, alphabet: bytes) -> bytes:
    position = rng.randrange(len(content))
    inserted = bytes(rng.choices(alphabet, k=rng.choice([0, 1, 1, 1])))
    return (
        content[:position] + inserted + content[position + rng.choice([0, 1, 1, 1]) :]
    )


@pytest.fixture(scope="module")
def random_data(tmp_path_factory) -> str:
    rng = random.Random(7)
    names = [str(number) for number in range(3_000)]
    archive = make_zip_bytes(make_release_files("A"))

    def random_text() -> str:
        return "".join(rng.choices(CHARACTERS, k=rng.randrange(5)))

    def random_tsv() -> bytes:
        header = rng.choice([b"", b"tag\tadsh\t", b"adsh\ttag\r\n"])
        return header + bytes(rng.choices(BYTES, k=rng.randrange(40)))

    tables = {
        "landing_files": [
            {"path": n, "file_name": "num.txt", "content": random_tsv()} for n in names
        ],
        "quarter_archives": [
            {"path": name, "content": corrupt_content(rng, archive, bytes(range(256)))}
            for name in names
        ],
        "json_files": [
            {
                "path": name,
                "content": corrupt_content(
                    rng, DOCUMENT.encode(), JSON_SYNTAX_BYTES
                ).decode(),
            }
            for name in names
        ],
        "raw_num": [{"adsh": random_text(), "footnote": random_text()} for _ in names],
        "base_num": [{"adsh": name, "tag": "T"} for name in names],
        "base_pre": [
            {"adsh": name, "tag": "T", "stmt": "BS", "plabel": random_text()}
            for name in names
        ],
        "base_sub": [{"adsh": name, "name": random_text()} for name in names],
    }
    return write_dataset(tmp_path_factory.mktemp("random"), tables)


def test_tsv_reader_matches_python_reference_on_random_bytes(spark, random_data):
    files = plain.read_landed_files(random_data)
    expected_records = [
        (file["path"], row.get("adsh"), row.get("tag"))
        for file in files
        for row in plain.records(file)
    ]
    assert_same_rows(
        loading.tsv_scan(spark, random_data).select("path", "adsh", "tag"),
        expected_records,
    )
    expected_counts = [
        (
            file["path"],
            len(lines),
            sum(plain.decode(line).encode() != line for _, line in lines),
        )
        for file in files
        for lines in [plain.get_numbered_lines(file)]
    ]
    counts_df = loading.load_counts(spark, random_data).select(
        "path", "n_rows", "n_invalid_utf8"
    )
    assert_same_rows(counts_df, expected_counts)


def test_corrupted_archive_is_extracted_intact_or_not_at_all(spark, random_data):
    valid_archives = rows_of(
        loading.archive_validation(spark, random_data).filter("status = 'ok'")
    )
    lines = [
        content.decode().splitlines()[1] for content in make_release_files("A").values()
    ]
    extracted_df = loading.archive_extract(spark, random_data).select("path", "line")
    assert valid_archives
    assert_same_rows(
        extracted_df, [(path, line) for path, *_ in valid_archives for line in lines]
    )


def test_json_load_matches_python_reference_on_corrupted_input(spark, random_data):
    expected = [
        (file["path"], index, plain.member(document, "cik", int))
        for file in plain.read_rows(random_data, "json_files")
        for index, document in enumerate(plain.documents(file["content"]) or [])
    ]
    loaded_df = documents.json_load(spark, random_data).select(
        "path", "doc_index", "cik"
    )
    assert_same_rows(loaded_df, expected)


def test_csv_export_round_trips_random_text(spark, random_data):
    assert_matches_sql(explorer.csv_export(spark, random_data), CSV_EXPORT, random_data)


def test_json_export_round_trips_random_text(spark, random_data):
    assert_matches_sql(
        documents.json_export(spark, random_data), JSON_EXPORT, random_data
    )
