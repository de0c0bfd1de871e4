"""Document-level toxicity scoring with a sentence-level string-kernel SVM.

The model is trained on a bounded sample of labelled texts. Scoring covers every sentence of every
text and requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from filinglake.llm.memo import WordCache
from filinglake.llm.sentences import Sentences
from filinglake.llm.tasks import (
    WorkerCachedObject,
    with_arrow_columns,
    named,
    store,
    to_utf8_bytes,
)
from filinglake.llm.toxicity_svm import ToxicityModel, train
from filinglake.session import union_all
from filinglake.sizing import MIB

THRESHOLD = 0.3

# Per-class limits on the size of the training sample.
SAMPLE_TEXTS = 1_500
SAMPLE_BYTES = 4 * MIB


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = SAMPLE_TEXTS,
    max_bytes: int = SAMPLE_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on the sentences or documents whose ids are labelled 1 (toxic) or 0 in ``labels``.

    Each class is sampled in id hash order, up to ``max_texts`` and ``max_bytes``, without
    truncating texts. Null ids and null labels are dropped, and texts are deduplicated. If either
    class has no words, the model gives every text the same score: the smoothed toxic label rate.
    """
    labels_df = labels.select(
        named(doc_id).alias("id"), named(label).cast("int").alias("label")
    )
    labels_df = labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
    class_counts = dict(labels_df.groupBy("label").count().collect())
    sort_keys = xxhash64("id"), "id"
    sampled_labels_df = union_all(
        labels_df.filter(f"label = {n}").orderBy(*sort_keys).limit(max_texts)
        for n in (0, 1)
    )
    sample_df = (
        docs.select(named(doc_id).alias("id"), to_utf8_bytes(text).alias("text"))
        .filter(octet_length("text") <= max_bytes)
        .join(broadcast(store(sampled_labels_df, "labelled")), "id")
        .groupBy("label", "text")
        .agg(F.min("id").alias("id"))
    )
    cumulative_window = Window.partitionBy("label").orderBy(*sort_keys, "text")
    within_budget = F.sum(octet_length("text")).over(cumulative_window) <= max_bytes
    rows = sorted(
        sample_df.withColumn("fits", within_budget)
        .filter("fits")
        .select("text", "label")
        .collect()
    )
    return train(
        [bytes(row["text"]) for row in rows],
        np.array([row["label"] == 1 for row in rows], bool),
        (class_counts.get(1, 0) + 0.1) / (sum(class_counts.values()) + 1),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column in [0, 1] that increases with a text's highest sentence margins.

    Text length does not dilute the score. Null or empty texts score the same as fully clean ones.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    An existing ``score`` column is replaced; all other columns pass through.
    """
    worker_state = WorkerCachedObject(
        docs.sparkSession, (model, WordCache(pa.float32()))
    )

    def score_block(texts: pa.Array) -> dict[str, np.ndarray]:
        local_model, cache = worker_state.get()
        sentences = Sentences.of(texts.to_pylist())
        margins = cache.values(
            sentences.words,
            lambda new_words: pa.array(local_model.word_margins(new_words)),
        )
        return {"score": local_model.scores(sentences, margins.to_numpy())}

    return with_arrow_columns(docs, "score double", score_block, to_utf8_bytes(text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns unchanged."""
    nested_df = docs.select(struct("*").alias("row"), named(text).alias("text"))
    return (
        score_toxicity(nested_df, model)
        .filter(col("score") < threshold)
        .select("row.*")
    )
