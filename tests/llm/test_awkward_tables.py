"""Test that every operator handles empty input, nulls, duplicates and column name collisions."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from filinglake.llm.fingerprints import with_fingerprint
from filinglake.llm.jaccard import drop_similar
from filinglake.llm.measurements import with_text_metrics
from filinglake.llm.packing import pack_chunks
from filinglake.llm.quality_model import fit_quality_model
from filinglake.llm.quality_rules import FilterPolicy, filter_by_policy
from filinglake.llm.sharding import assign_shards
from filinglake.llm.substrings import remove_repeated_passages
from filinglake.llm.tasks import named
from filinglake.llm.tokenizing import encode
from filinglake.llm.toxicity import drop_toxic
from filinglake.llm.toxicity_svm import train
from filinglake.llm.urls import filter_urls
from filinglake.llm.vocabulary import Vocabulary
from tests.comparing import rows_of
from tests.llm.corpora import make_docs_df

# Column names that operators use internally, plus names that require quoting.
PASSTHROUGH_COLUMNS = [
    *"result Key found kept row block digest position position_place number words claims".split(),
    *["count", "value", "input0", "odd.name", "back`tick"],
]

EDGE_CASE_ROWS = [(None, None), (None, None), (1, ""), (2, "a://b c")]

# Test case name -> (operator, one of the columns it adds, or None if it adds none).
OPERATORS = {
    "encode": (
        lambda docs: encode(docs, Vocabulary([bytes([n]) for n in range(256)])),
        "n_tokens",
    ),
    "similar": (drop_similar, None),
    "passages": (remove_repeated_passages, "n_removed"),
    "rules": (lambda docs: filter_by_policy(docs, FilterPolicy("lenient", ())), None),
    "toxicity": (
        lambda docs: drop_toxic(docs, train([], np.array([], bool), 0.1)),
        None,
    ),
    "urls": (
        lambda docs: filter_urls(docs, docs.select("text"), url="text"),
        "verdict",
    ),
    "packing": (
        lambda docs: pack_chunks(docs.withColumn("length", lit(3)), 8, ["doc_id"]),
        "offset",
    ),
    "fingerprints": (with_fingerprint, "fingerprint"),
    "shards": (lambda docs: assign_shards(docs, ["text", "odd.name"], 4), "slot"),
    "quality": (
        lambda docs: fit_quality_model(
            with_text_metrics(docs), with_text_metrics(docs)
        ).score(with_text_metrics(docs)),
        "score",
    ),
}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=len)
@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_passthrough_columns_and_overwrites_output_columns(spark, name, rows):
    operator, added_column = OPERATORS[name]
    docs = make_docs_df(spark, rows).withColumns(
        dict.fromkeys(PASSTHROUGH_COLUMNS, lit("own"))
    )
    result_df = operator(
        docs.withColumn(added_column.upper(), lit("stale")) if added_column else docs
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    actual = result_df.toArrow()
    assert rows_of(actual.select(docs.columns)) == rows_of(
        docs.select(*map(named, docs.columns))
    )
    if added_column:
        assert all(
            value not in ("stale", None) for value in actual[added_column].to_pylist()
        )
    else:
        assert result_df.columns == docs.columns
