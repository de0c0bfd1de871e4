"""Queries that run each operator over a full corpus, as functions of ``(spark, data_dir)``.

Results contain hashes instead of texts and token ids, so that runs can be audited and compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from filinglake.llm import (
    jaccard,
    packing,
    quality_rules,
    sharding,
    substrings,
    tokenizing,
    toxicity,
)
from filinglake.llm.corpus import in_fold, read_corpus, get_tokenizer_path
from filinglake.llm.measurements import with_text_metrics
from filinglake.llm.quality_model import fit_quality_model
from filinglake.llm.tasks import store, to_utf8_bytes
from filinglake.llm.toxicity_svm import ToxicityModel
from filinglake.llm.vocabulary import Vocabulary
from filinglake.sizing import repartition_if_underparallelized

RANK_FILE = "byte_bpe_50k.tiktoken"
MODEL_FILE = "byte_bpe_50k.json"

# (held-out fold, number of folds) for each classifier.
TOXICITY_FOLD = 2, 4
QUALITY_FOLD = 1, 3

N_SHARDS = 40
SHARD_DIMENSIONS = "lang", "source", "size"
RECORD_HEADER_BYTES = 16


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    vocabulary = Vocabulary.from_ranks(get_tokenizer_path(RANK_FILE, tokenizer_dir))
    return tokenizing.encode(
        _read_texts(spark, data_dir), vocabulary, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    return jaccard.cluster_near_duplicates(_read_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return substrings.remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics and its results under the base and web policies."""
    results_df = quality_rules.write_rule_results(_read_texts(spark, data_dir))
    return quality_rules.apply_policy(results_df, quality_rules.WEB_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "policy",
        "failures",
        "failed_rules",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out fold."""
    labels_df = read_corpus(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return toxicity.fit_toxicity_model(_read_texts(spark, data_dir), labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    scored_df = toxicity.score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _format_predictions(scored_df, in_fold(*TOXICITY_FOLD), toxicity.THRESHOLD)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return build_packing_manifest(_read_texts(spark, data_dir), tokenizer_dir)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum."""
    vocabulary = Vocabulary.from_json(get_tokenizer_path(MODEL_FILE, tokenizer_dir))
    chunks_df = packing.split_into_chunks(
        tokenizing.encode(docs.select("doc_id", "text"), vocabulary)
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack_chunks(checksummed_df)


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over language, source and size.

    The sharding strategy (``law``) is ``rows``: shard row counts differ by at most one. Assignment
    therefore depends on the other documents, so ``grown_shard``, the shard a document would get
    if one more shard were added, is null.
    """
    records_df = read_corpus(spark, data_dir).select(
        "doc_id",
        (
            octet_length(to_utf8_bytes("text")).cast("bigint") + RECORD_HEADER_BYTES
        ).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        "lang",
        "source",
    )
    return sharding.assign_shards(records_df, SHARD_DIMENSIONS, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on positives outside the held-out fold."""
    metrics_df = store(
        with_text_metrics(_read_texts(spark, data_dir)).drop("text"), "measurements"
    )
    labels_df = read_corpus(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    model = fit_quality_model(
        metrics_df,
        metrics_df.join(labels_df.filter("quality = 1"), "doc_id", "left_semi"),
    )
    return _format_predictions(model.score(metrics_df), in_fold(*QUALITY_FOLD), 0.5)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underparallelized(
        read_corpus(spark, data_dir).select("doc_id", "text"), "doc_id"
    )


def _format_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
