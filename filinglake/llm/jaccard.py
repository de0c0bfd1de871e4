"""Near-duplicate clustering by an exact Jaccard join on word shingles, using universe partitioning.

1. Deduplicate identical texts and generate signatures with :mod:`filinglake.llm.pigeonhole`.
2. Drop signatures that occur only once in the corpus, which is nearly all of them.
3. Estimate each probe unit's cost from the lengths of the remaining posting lists, and probe only
   the cheapest units of each shingle set.
4. Verify candidates without materializing pairs. Texts that share posting lists are grouped into
   blocks of bounded size. Each text is shuffled once to every tile (pair of blocks) in which it has
   a candidate, where its shingles are compared exactly.
5. Emit only one edge per text from each tile, and merge the edges into connected components.

A large cluster of near duplicates spans many blocks. Each block is first compared with just two
others, and texts connected by that pass are never compared again, so the cost is linear in the
cluster size. Only candidates that are not connected need an exhaustive, tile-by-tile comparison.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from filinglake.llm import overlaps, pigeonhole
from filinglake.llm.buckets import HOT_BUCKET_FACTOR, map_reduce_buckets
from filinglake.llm.pigeonhole import (
    HAS_TWO_UNITS,
    IN_LOWER_BAND,
    ONE_DELETED,
    PigeonholeScheme,
)
from filinglake.llm.ranking import bucket_index
from filinglake.llm.tasks import (
    with_arrow_columns,
    named,
    scaled_shuffle_partitions,
    store,
    unique_column_name,
    to_utf8_bytes,
)
from filinglake.llm.texts import (
    find_frequent_keys,
    mix64,
    counts_to_offsets,
    ranges,
    make_salts,
)
from filinglake.operators.components import find_connected_components
from filinglake.operators.skew import salted_join
from filinglake.session import union_all

SHINGLE_WIDTH = 5
THRESHOLD = 0.8

# Approximate block size limits; whichever is reached first applies.
TEXTS_PER_BLOCK = 1_000
SHINGLES_PER_BLOCK = 300_000

BYTES_PER_SIGNATURE = 9


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents by linking pairs whose Jaccard similarity is at least ``threshold``.

    Shingles are compared after ASCII lowercasing. Returns ``doc_id``, ``n_shingles`` and
    ``component_id`` (the smallest id in the connected component) for each row. ``count_links`` adds
    ``n_links``, the number of other rows it is directly linked to, which requires verifying every
    pair even within large clusters.

    A text with fewer than ``width`` words is a single shingle. A null or wordless text has no
    shingles and is never linked. Duplicate rows are treated like any other exact duplicates. Ids
    are only labels: a null id never identifies a component, and equal ids do not create a link.
    Other columns are ignored, empty input gives empty output, and texts are never truncated.
    """
    clusters = _build_clusters(docs, width, threshold, doc_id, text, count_links).drop(
        "digest"
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_similar(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the document with the smallest id in each :func:`cluster_near_duplicates` cluster.

    Rows with that id and the same text are deduplicated. Rows with a null id are all kept, as are
    null and wordless texts, which belong to no cluster. Empty input gives empty output, and all
    other columns pass through, regardless of their names.
    """
    key_col = unique_column_name(docs, "key")
    digest_col = unique_column_name(docs, "digest")
    clusters = _build_clusters(docs, width, threshold, doc_id, text, count_links=False)
    representatives = (
        clusters.filter("doc_id = component_id")
        .select("doc_id", "digest")
        .toDF(key_col, digest_col)
    )
    return (
        docs.withColumns({key_col: named(doc_id), digest_col: _digest(text)})
        .join(representatives, [key_col, digest_col], "left_semi")
        .dropDuplicates([key_col, digest_col])
        .drop(key_col, digest_col)
        .union(docs.filter(named(doc_id).isNull()))
    )


def _build_clusters(
    docs: DataFrame,
    width: int,
    threshold: float,
    doc_id: str,
    text: str,
    count_links: bool,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    scheme = PigeonholeScheme(width, Fraction(threshold).limit_denominator(10_000))
    hashed_docs = docs.select(
        named(doc_id).alias("doc_id"),
        to_utf8_bytes(text).alias("text"),
        _digest(text).alias("digest"),
    )
    doc_digests = store(
        hashed_docs.withColumn("size", octet_length("text")).drop("text"), "members"
    )
    n_bytes = doc_digests.agg(F.sum("size")).first()[0] or 0

    with scaled_shuffle_partitions(docs.sparkSession, n_bytes):
        texts = store(_deduplicate_texts(hashed_docs, scheme), "texts")
        entries = store(_find_shared_signatures(texts, scheme, n_bytes), "entries")
        probes = store(_select_cheapest_probes(entries, texts, scheme), "probes")
        postings = store(
            _build_probed_postings(probes, entries, texts, scheme), "postings"
        )
        components = store(
            _assign_components(
                texts, _find_similarity_edges(postings, texts, scheme, count_links)
            ),
            "classes",
        )

    has_words = col("n_shingles") > 0
    return salted_join(doc_digests, components, ["digest"]).select(
        "doc_id",
        "n_shingles",
        when(has_words, col("component_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_words, col("n_links")).otherwise(0).alias("n_links"),
        "digest",
    )


def _digest(text: str) -> Column:
    return unhex(sha2(to_utf8_bytes(text), 256))


def _has_flag(flag: int) -> Column:
    return col("slot").bitwiseAND(flag) != 0


def _posting_list_key(is_deletion: Column) -> Column:
    """Return a signature's posting list key, in the whole-segment or the one-deletion index."""
    return col("signature").bitwiseXOR(is_deletion.cast("bigint"))


def _with_band_list_keys(texts: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    """Pair each text with its size band number, the key of a posting list for the whole band."""
    band = bucket_index(col("n_shingles") - 1, scheme.band_tops())
    return texts.filter("n_shingles > 0").select(
        band.cast("bigint").alias("list"), "text_id"
    )


def _deduplicate_texts(hashed_docs: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    texts = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("n_copies"),
        first("text").alias("text"),
    )
    return with_arrow_columns(
        texts,
        "n_shingles bigint",
        lambda text: {"n_shingles": scheme.shingles(text)[1]},
        col("text"),
    ).withColumn("text_id", monotonically_increasing_id())


def _find_shared_signatures(
    texts: DataFrame, scheme: PigeonholeScheme, n_bytes: int
) -> DataFrame:
    def emit_entries(
        text: pa.Array, text_id: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        entries = scheme.entries(text, text_id)
        shuffle_keys = entries["signature"].copy()
        # Salt hot signatures, leaving two entries unsalted so their bucket sees they are shared.
        indices, counts = find_frequent_keys(shuffle_keys, HOT_BUCKET_FACTOR)
        starts = counts_to_offsets(counts)[:-1]
        salted_keys = mix64(
            shuffle_keys[indices[starts]]
            + make_salts(entries["text_id"][indices[starts]])
        )
        shuffle_keys[indices[ranges(starts + 2, counts - 2)]] = np.repeat(
            salted_keys, counts - 2
        )
        return entries, shuffle_keys

    def filter_shared(entries: np.ndarray) -> dict[str, np.ndarray]:
        indices, _ = find_frequent_keys(entries["signature"].copy(), 2)
        indices = np.append(
            indices, np.setdiff1d(np.flatnonzero(entries["spare"] < 0), indices, True)
        )
        columns = {name: entries[name][indices] for name in entries.dtype.names}
        return columns | {"signature": columns["signature"].view(np.int64)}

    return map_reduce_buckets(
        texts.select("text", "text_id"),
        emit_entries,
        pigeonhole.ENTRY_DTYPE,
        n_bytes // BYTES_PER_SIGNATURE,
        filter_shared,
        "signature bigint, slot int, spare int, text_id bigint",
    )


def _select_cheapest_probes(
    entries: DataFrame, texts: DataFrame, scheme: PigeonholeScheme
) -> DataFrame:
    """Select the posting lists each text probes, skipping its ``spare`` most expensive units.

    Units whose signatures were dropped have no cost and no matches, so they need no rows.
    """
    is_deletion = _has_flag(ONE_DELETED)
    is_lower = _has_flag(IN_LOWER_BAND)
    list_lengths = (
        entries.filter(~is_lower)
        .groupBy("signature")
        .agg(
            count_if(~is_deletion).alias("n_whole"),
            count_if(is_deletion).alias("n_deleted"),
        )
    )
    # The first unit matches identical segments; the second matches those differing by one shingle.
    first_cost = when(~is_deletion, col("n_whole") - (~is_lower).cast("int")).otherwise(
        0
    )
    n_supersets = when(_has_flag(HAS_TWO_UNITS), col("n_deleted")).otherwise(0)
    second_cost = when(is_deletion, col("n_whole")).otherwise(n_supersets)
    probe_key = ["text_id", "lower"]
    segments = (
        salted_join(entries, list_lengths, ["signature"])
        .filter(first_cost + second_cost > 0)
        .withColumns(
            {"lower": is_lower, "segment": col("slot").bitwiseAND(~ONE_DELETED)}
        )
        .repartition(*probe_key)
        .groupBy(*probe_key, "spare", "segment")
        .agg(
            F.sum(first_cost).alias("first"),
            F.sum(second_cost).alias("second"),
            collect_list(when(first_cost > 0, _posting_list_key(lit(False)))).alias(
                "equal"
            ),
            collect_list(when(second_cost > 0, _posting_list_key(~is_deletion))).alias(
                "near"
            ),
        )
    )
    # The second unit requires the first, so average their costs when the second is cheaper.
    mean_cost = (col("first") + col("second")) / 2
    has_two_units = col("segment").bitwiseAND(HAS_TWO_UNITS) != 0
    units = array(
        struct(
            when(has_two_units, least("first", mean_cost))
            .otherwise(col("first"))
            .alias("cost"),
            col("equal").alias("lists"),
        ),
        struct(greatest("second", mean_cost).alias("cost"), col("near").alias("lists")),
    )
    cost_window = Window.partitionBy(*probe_key).orderBy(
        desc("unit.cost"), "segment", desc("nth")
    )
    probes = (
        segments.select(
            *probe_key, "spare", "segment", posexplode(units).alias("nth", "unit")
        )
        .filter(has_two_units | (col("nth") == 0))
        .withColumn("rank", row_number().over(cost_window))
        .filter("rank > spare")
        .select(explode("unit.lists").alias("list"), "text_id")
    )
    return probes.union(_build_full_band_probes(entries, texts, scheme))


def _build_full_band_probes(
    entries: DataFrame, texts: DataFrame, scheme: PigeonholeScheme
) -> DataFrame:
    """Fall back to probing the whole band for texts whose shingles fall into too few segments."""
    fallback_texts = entries.filter("spare < 0").select(
        "text_id", _has_flag(IN_LOWER_BAND).alias("lower")
    )
    return (
        fallback_texts.distinct()
        .join(_with_band_list_keys(texts, scheme), "text_id")
        .select((col("list") - col("lower").cast("int")).alias("list"), "text_id")
    )


def _build_probed_postings(
    probes: DataFrame, entries: DataFrame, texts: DataFrame, scheme: PigeonholeScheme
) -> DataFrame:
    """Union each probed list's probes and index entries; ``leader`` is its smallest probing id."""
    indexed = entries.filter(~_has_flag(IN_LOWER_BAND)).select(
        _posting_list_key(_has_flag(ONE_DELETED)), "text_id"
    )
    if not entries.filter("spare < 0").isEmpty():
        indexed = indexed.union(_with_band_list_keys(texts, scheme))
    postings = probes.withColumn("probes", lit(True)).union(
        indexed.select("*", lit(False))
    )
    return salted_join(
        postings, probes.groupBy("list").agg(F.min("text_id").alias("leader")), ["list"]
    )


def _find_similarity_edges(
    postings: DataFrame, texts: DataFrame, scheme: PigeonholeScheme, verify_all: bool
) -> DataFrame:
    """Verify all candidates if ``verify_all``, otherwise only enough to determine the components."""
    assignments = postings.groupBy("text_id").agg(F.min("leader").alias("home"))
    texts = store(
        assignments.join(texts.drop("digest", "first_id"), "text_id"), "candidates"
    )
    assignments = _split_into_blocks(texts.select("text_id", "home", "n_shingles"))
    oversized = assignments.filter("n_parts > 1")
    edges = []
    if not verify_all and not oversized.isEmpty():
        edges.append(
            _verify_candidates(_assign_adjacent_tiles(oversized), texts, scheme)
        )
        assignments = _split_into_blocks(
            _regroup_large_components(assignments, edges[0])
        )
    return union_all(
        [
            *edges,
            _verify_candidates(
                _assign_candidate_tiles(postings, assignments), texts, scheme
            ),
        ]
    )


def _split_into_blocks(assignments: DataFrame) -> DataFrame:
    """Hash-partition each blocking key (``home``) into ``n_parts``, so a ``part`` fits a block."""
    load = greatest(
        count("*") / TEXTS_PER_BLOCK, F.sum("n_shingles") / SHINGLES_PER_BLOCK
    )
    hot_keys = (
        assignments.groupBy("home")
        .agg(ceil(load).alias("n_parts"))
        .filter("n_parts > 1")
    )
    with_part_counts = salted_join(
        assignments, store(hot_keys, "crowds"), ["home"], "left"
    ).fillna(1, ["n_parts"])
    return with_part_counts.withColumn(
        "part", pmod(xxhash64("text_id"), col("n_parts"))
    )


def _block(offset: Column | int = 0) -> Column:
    return xxhash64("home", pmod(col("part") + offset, col("n_parts")))


def _tile_key(other_block: Column) -> Column:
    block_pair = least("block", other_block).alias("low"), greatest(
        "block", other_block
    ).alias("high")
    return struct(*block_pair).alias("tile")


def _assign_adjacent_tiles(assignments: DataFrame) -> DataFrame:
    """Assign each text to the tiles pairing its block with the previous and next, in a ring."""
    neighbors = assignments.withColumn("block", _block()).withColumn(
        "step", explode(lit([-1, 1]))
    )
    return neighbors.select(
        "text_id", "block", _tile_key(_block(col("step")))
    ).distinct()


def _regroup_large_components(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Give each large connected component found so far its own negative blocking key (``home``)."""
    roots = find_connected_components(edges, "text_id", "root").withColumnRenamed(
        "node", "text_id"
    )
    large_roots = (
        roots.groupBy("root")
        .count()
        .filter(col("count") > TEXTS_PER_BLOCK // 10)
        .select("root")
    )
    large_components = salted_join(roots, store(large_roots, "large-groups"), ["root"])
    blocking_key = coalesce(-1 - col("root"), col("home"))
    with_roots = assignments.join(large_components, "text_id", "left")
    return store(
        with_roots.select("text_id", blocking_key.alias("home"), "n_shingles"), "homes"
    )


def _assign_candidate_tiles(postings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each text and its ``block``, once for every ``tile`` in which it has a candidate.

    Members of a posting list are joined by ``group`` before they are joined by block, so that pairs
    within an already connected component are never generated.
    """
    group = least("home", lit(0)).alias("group")
    blocks = assignments.select("text_id", _block().alias("block"), group)
    block_postings = store(postings.drop("leader").join(blocks, "text_id"), "placed")
    join_keys = ["list", "probes", "other_group"]
    other_blocks = block_postings.select("list", ~col("probes"), "group", "block").toDF(
        *join_keys, "other"
    )
    other_blocks = store(other_blocks.distinct(), "list-blocks")
    group_matches = salted_join(
        block_postings, other_blocks.select(join_keys).distinct(), ["list", "probes"]
    )
    unresolved = group_matches.filter(
        (col("group") == 0) | (col("group") != col("other_group"))
    )
    block_matches = salted_join(unresolved, other_blocks, join_keys)
    return block_matches.select("text_id", "block", _tile_key(col("other"))).distinct()


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, scheme: PigeonholeScheme
) -> DataFrame:
    verify = partial(
        overlaps.verify_tiles, width=scheme.width, threshold=scheme.threshold
    )
    tiles = (
        tile_assignments.join(texts.select("text_id", "text", "n_copies"), "text_id")
        .repartition("tile")
        .sortWithinPartitions("tile.low", "tile.high")
    )
    return store(tiles.mapInArrow(verify, overlaps.EDGE_SCHEMA), "links")


def _assign_components(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct text's component id (smallest document id) and count of linked rows."""
    roots = find_connected_components(edges, "text_id", "root").withColumnRenamed(
        "node", "text_id"
    )
    degrees = edges.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    with_roots = (
        texts.join(roots, "text_id", "left")
        .join(degrees, "text_id", "left")
        .select(
            "digest",
            "first_id",
            "n_shingles",
            coalesce("root", "text_id").alias("root"),
            (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        )
    )
    with_roots = store(with_roots, "rooted")
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(with_roots, component_ids, ["root"]).drop("root", "first_id")
