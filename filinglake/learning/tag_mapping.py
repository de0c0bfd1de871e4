"""Map custom tags to their most similar standard tags.

A tag's features are the words in its name, labels and definition, plus the statements it appears
on. Features are weighted by TF-IDF, with the standard tags as the documents, and tags of a
compatible kind are compared by cosine similarity.

An inverted index computes each custom tag's dot product with every standard tag that shares a
feature with it. Most pairs share one, so pairs are never materialized as rows: the vectors are
cogrouped into tiles of bounded size, and each tile emits only the top two matches per custom tag.
The standard taxonomy does not grow with the number of filings, so neither does the work per tag.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    log,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from filinglake.learning.cosines import (
    CANDIDATE_SCHEMA,
    DECIMALS,
    N_CANDIDATES,
    closest_tags,
)
from filinglake.operators.ordering import top_n_per_group
from filinglake.operators.skew import salted_join
from filinglake.schemas import QUARTER_COLUMN
from filinglake.scratch import materialize
from filinglake.sizing import estimate_task_count

# Weight of each feature source. Names are carefully chosen, while definitions are long and noisy.
FEATURE_SOURCE_WEIGHTS = {
    "tag": 1.0,
    "tlabel": 1.0,
    "plabel": 0.5,
    "stmt": 0.5,
    "doc": 0.15,
}

WORD_PATTERN = r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})|\p{Lo}+"

TAG_KEY = ["tag", "version"]
KIND_COLUMNS = ["abstract", "datatype", "iord"]

# Approximate maximum number of custom tags per tile, and likewise of standard tags.
TILE_SIZE = 10_000

# Each definition or presentation line explodes into dozens of feature rows.
MENTIONS_PER_TASK = 50_000


def map_custom_tags(
    pre: DataFrame, tag: DataFrame, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return one row per custom tag and version, with its two most similar standard tags.

    The best match is ``standard_tag``, scored by ``similarity``, and the second is ``runner_up``.
    A low score or a close runner-up indicates a low-confidence match. A tag stays unmapped only if
    it shares no feature with any standard tag of its kind.
    """
    definitions = materialize(_get_latest_definitions(tag), "definitions")
    features = materialize(_extract_features(pre, definitions), "tag-features")
    is_custom = col("is_custom")
    standard_features = features.filter(~is_custom)
    n_standard = definitions.filter(~is_custom).select("tag").distinct().count()
    doc_freqs = materialize(
        standard_features.groupBy("feature").count(), "feature-users"
    )
    standard_vectors = _build_tfidf_vectors(standard_features, doc_freqs, n_standard)
    taxonomy = _with_latest_kind(standard_vectors, definitions.filter(~is_custom))

    custom_tags = definitions.filter(is_custom)
    vectors = _build_tfidf_vectors(features.filter(is_custom), doc_freqs, n_standard)
    vectors = vectors.join(custom_tags.select(*TAG_KEY, "kind"), TAG_KEY)
    block_counts = (
        max(1, math.ceil(n / tile_side)) for n in (custom_tags.count(), n_standard)
    )
    matches = _select_top_matches(
        _find_nearest_per_tile(vectors, taxonomy, *block_counts)
    )
    return custom_tags.select(*TAG_KEY, "tlabel").join(matches, TAG_KEY, "left")


def _get_latest_definitions(tag: DataFrame) -> DataFrame:
    """Return the latest definition of each tag and version.

    ``kind`` combines the abstract (heading) flag, data type and period type (instant or duration).
    """
    kind = array(KIND_COLUMNS).alias("kind")
    is_custom = (col("custom") == "1").alias("is_custom")
    return (
        tag.filter(col("custom").isin("0", "1"))
        .groupBy(TAG_KEY)
        .agg(
            F.max(struct(QUARTER_COLUMN, is_custom, kind, "tlabel", "doc")).alias(
                "latest"
            )
        )
        .select(*TAG_KEY, "latest.*")
    )


def _extract_features(pre: DataFrame, definitions: DataFrame) -> DataFrame:
    """Compute the ``strength`` of each ``feature`` per tag, merging a standard tag's versions.

    Each feature source contributes its weight, multiplied by the fraction of the tag's definitions
    or presentation lines in which it contains the feature.
    """
    key_cols = ["is_custom", *TAG_KEY]
    version = when(col("is_custom"), col("version")).otherwise("").alias("version")

    def build_mentions(
        df: DataFrame, origin: str, sources: Mapping[str, Column]
    ) -> DataFrame:
        weighted_sources = (
            struct(
                lit(FEATURE_SOURCE_WEIGHTS[name]).alias("weight"),
                terms.alias("features"),
            )
            for name, terms in sources.items()
        )
        sources_col = array(*weighted_sources).alias("sources")
        return df.select(
            "is_custom", "tag", version, lit(origin).alias("origin"), "n", sources_col
        )

    lines = pre.groupBy(*TAG_KEY, "stmt", "plabel").agg(count("*").alias("n"))
    lines = salted_join(lines, definitions.select(key_cols), TAG_KEY, skewed_like=pre)
    line_sources = {
        "plabel": _words("plabel"),
        "stmt": array(concat(lit("stmt="), "stmt")),
    }
    definition_sources = {name: _words(name) for name in ("tag", "tlabel", "doc")}
    mentions = build_mentions(
        definitions.withColumn("n", lit(1)), "definition", definition_sources
    ).unionByName(build_mentions(lines, "line", line_sources))
    mentions = materialize(mentions, "tag-mentions")
    totals = mentions.groupBy(*key_cols, "origin").agg(F.sum("n").alias("total"))
    n_tasks = estimate_task_count(pre.sparkSession, mentions.count(), MENTIONS_PER_TASK)

    # Colocate a custom tag's few mentions, but spread a standard tag's many labels to avoid skew.
    return (
        salted_join(mentions, totals, [*key_cols, "origin"])
        .repartition(n_tasks, *TAG_KEY, when(~col("is_custom"), col("sources")))
        .select(*key_cols, (col("n") / col("total")).alias("share"), inline("sources"))
        .withColumn("feature", explode("features"))
        .filter(col("feature") != "")
        .groupBy(*key_cols, "feature")
        .agg(F.sum(col("weight") * col("share")).alias("strength"))
    )


def _words(text_col: str) -> Column:
    """Tokenize prose or a CamelCase name into distinct lowercase words."""
    words = array_join(regexp_extract_all(text_col, lit(WORD_PATTERN), 0), " ")
    return array_distinct(split(lower(words), " "))


def _build_tfidf_vectors(
    features: DataFrame, doc_freqs: DataFrame, n_standard: int
) -> DataFrame:
    """Build each tag's sparse TF-IDF ``vector`` and its L2 norm, ``length``.

    A feature that appears in no standard tag gets the maximum IDF, so that out-of-vocabulary words
    lower all of their tag's similarity scores.
    """
    idf = log((n_standard + 1) / coalesce("count", lit(1)))
    return (
        salted_join(features, doc_freqs, ["feature"], "left")
        .select(*TAG_KEY, "feature", (col("strength") * idf).alias("weight"))
        .repartition(*TAG_KEY)
        .groupBy(TAG_KEY)
        .agg(
            collect_list(struct("feature", "weight")).alias("vector"),
            sqrt(F.sum(F.pow("weight", 2))).alias("length"),
        )
        .select(*TAG_KEY, "vector", "length")
    )


def _with_latest_kind(vectors: DataFrame, definitions: DataFrame) -> DataFrame:
    """Add the ``kind`` from each standard tag's latest definition."""
    latest_kind = max_by("kind", struct(QUARTER_COLUMN, "version")).alias("kind")
    return materialize(
        vectors.join(definitions.groupBy("tag").agg(latest_kind), "tag"), "taxonomy"
    )


def _find_nearest_per_tile(
    custom: DataFrame, standard: DataFrame, n_custom_blocks: int, n_standard_blocks: int
) -> DataFrame:
    """Find each custom tag's nearest neighbors of a compatible kind in each standard tag block.

    Both sides are hash-partitioned into blocks, and each pair of blocks is cogrouped as one tile.
    """
    n_tasks = n_custom_blocks * n_standard_blocks

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64(*TAG_KEY), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def group_by_tile(
        tags: DataFrame, custom_block: Column, standard_block: Column
    ) -> GroupedData:
        tiled = tags.select(
            "*", custom_block.alias("across"), standard_block.alias("down")
        )
        return tiled.repartition(n_tasks, "across", "down").groupBy("across", "down")

    return (
        group_by_tile(
            custom, hash_to_block(n_custom_blocks), explode_blocks(n_standard_blocks)
        )
        .cogroup(
            group_by_tile(
                standard,
                explode_blocks(n_custom_blocks),
                hash_to_block(n_standard_blocks),
            )
        )
        .applyInArrow(closest_tags, CANDIDATE_SCHEMA)
        .withColumn("similarity", F.round("similarity", DECIMALS))
    )


def _select_top_matches(similarities: DataFrame) -> DataFrame:
    """Pivot each custom tag's two most similar standard tags into a single row."""

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("rank") == rank, col(column)))

    order_by = [desc("similarity"), asc("standard_tag")]
    return (
        top_n_per_group(similarities, TAG_KEY, order_by, N_CANDIDATES, "rank")
        .groupBy(TAG_KEY)
        .agg(
            value_at_rank(1, "standard_tag").alias("standard_tag"),
            value_at_rank(1, "similarity").alias("similarity"),
            value_at_rank(2, "standard_tag").alias("runner_up"),
            value_at_rank(2, "similarity").alias("runner_up_similarity"),
        )
    )
