"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last return documents with the input columns.
Null or empty text passes the first stage and is filtered out by the second. Null ids, nulls in
other columns and extra columns of any name pass through, and empty input produces empty output.
Text is never truncated. Duplicate rows are treated identically until stage three deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from filinglake.llm.corpus import read_corpus
from filinglake.llm.jaccard import drop_similar
from filinglake.llm.quality_rules import filter_by_policy
from filinglake.llm.queries import build_packing_manifest, train_toxicity_model
from filinglake.llm.substrings import remove_repeated_passages
from filinglake.llm.tasks import store
from filinglake.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules under the web policy."""
    return filter_by_policy(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per cluster of exact or near duplicates, including identical rows."""
    return drop_similar(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document and recompute ``n_chars``. Keeps every row."""
    passthrough = struct("*").withField("text", lit("")).alias("row")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text", passthrough))
    n_chars = length("text").cast("bigint")
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return deduplicated.select(row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", passing_rules),
    ("jaccard_join", one_per_group),
    ("substring_dedup", without_repeats),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, writing each stage's output to the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
