"""Test the pipeline stages in sequence, and check the two with SQL equivalents against DuckDB."""

import duckdb
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from filinglake.llm import queries, queries_sql
from filinglake.llm.corpus import TABLE_SCHEMAS, read_corpus
from filinglake.llm.tasks import store
from filinglake.session import create_local_df
from filinglake.sources.dataset import table_path
from tests.comparing import rows_of
from tests.llm.corpora import documents, apply_random_edits, junk, prose


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["groups", "passages"],
)
def test_query_matches_reference_sql(spark, given_data, query, sql):
    connection = duckdb.connect()
    connection.register("documents", read_corpus(spark, given_data).toArrow())
    assert rows_of(query(spark, given_data)) == rows_of(
        connection.sql(sql).to_arrow_table()
    )


@pytest.fixture
def corpus(spark, chance, tmp_path) -> str:
    """Write 40 clean documents, then duplicates, a quotation, junk, a null and toxic examples."""
    texts = [prose(chance, 200) for _ in range(40)]
    texts += [
        texts[0],
        apply_random_edits(chance, texts[1], 2),
        f"{prose(chance, 180)}\n{texts[2]}",
    ]
    texts += [junk(chance, 200), None]
    texts += [f"{prose(chance, 96)} You nitwit. {prose(chance, 96)}" for _ in range(15)]
    n_chars = length("text").cast("bigint")
    metadata_columns = {"lang": lit("en"), "source": lit("web"), "n_chars": n_chars}
    documents(spark, texts).withColumns(metadata_columns).write.parquet(
        table_path(tmp_path, "documents")
    )
    labels = [(doc_id, 1, int(doc_id >= 45)) for doc_id in range(55)]
    create_local_df(spark, labels, TABLE_SCHEMAS["labels"]).write.parquet(
        table_path(tmp_path, "labels")
    )
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, chance, corpus):
    docs = read_corpus(spark, corpus)
    null_id_df = create_local_df(
        spark, [(None, prose(chance, 99), None, None, None)], TABLE_SCHEMAS["documents"]
    )
    extra_columns = dict.fromkeys(
        ["score", "n_words", "row", "length", "n_removed"], lit("own")
    )
    docs = (
        docs.union(docs.filter("doc_id = 3"))
        .union(null_id_df)
        .withColumns(extra_columns)
    )
    expected_dtypes, remaining_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, corpus), name)
        assert docs.dtypes == expected_dtypes
        remaining_ids[name] = [row[0] for row in rows_of(docs)]

    assert remaining_ids["toxicity"] == [None, *sorted([3, *range(45)])]
    assert remaining_ids["quality_rules"] == [None, *sorted([3, *range(43)])]
    assert (
        remaining_ids["jaccard_join"]
        == remaining_ids["substring_dedup"]
        == [None, *range(40), 42]
    )
    quoting_doc = docs.filter("doc_id = 42").first()
    assert (len(quoting_doc.text.split()), quoting_doc.n_chars) == (
        180,
        len(quoting_doc.text),
    )
    assert rows_of(docs.select(*extra_columns).distinct()) == [
        ("own",) * len(extra_columns)
    ]
    chunks_df = corpus_pipeline.packed(spark, docs, corpus)
    assert [row[0] for row in rows_of(chunks_df)] == remaining_ids["substring_dedup"]


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    for name in ("documents", "labels"):
        create_local_df(spark, [], TABLE_SCHEMAS[name]).write.parquet(
            table_path(tmp_path, name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
