"""URL filtering with a small set of host and path rules and an arbitrarily large blocklist.

A blocked Bloom filter built from the blocklist is broadcast to rule out most pages without a
shuffle. Only possible hits are joined against the blocklist itself, which removes false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from filinglake.llm.tasks import named, store, unique_column_name
from filinglake.operators.skew import salted_join
from filinglake.sizing import MIB

# Each Bloom filter block is one cache line, and a URL sets one bit in each of its 64-bit words.
WORDS_PER_BLOCK = 8
BITS_PER_URL = 16

# Past this cap, the false positive rate rises. More pages reach the join, but verdicts stay exact.
MAX_FILTER_BYTES = 64 * MIB

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = "utm_[a-z]+|fbclid|gclid|msclkid|ref"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host followed by the path, such as ``example.com/de/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the host after the first ``://``, ASCII-lowercased, or an empty string if absent."""
    return translate(
        _extract_url_part(url, "([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, without the query or fragment, or an empty string if absent."""
    return _extract_url_part(url, "[^/?#]*([^?#]*)")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.`` or ``m.`` prefix, trailing slash, fragment
    and tracking parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"^(.*@)?((www|m)\.)?|\.?(:80|:443)?\z", ""
    )
    parameters = F.filter(
        split(_extract_url_part(url, r"[^?#]*\??([^#]*)"), "&"),
        lambda parameter: ~parameter.rlike(rf"^(\z|({TRACKING_PARAMETERS})=)"),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(host, rtrim(extract_path(url), lit("/")))
    return when(host != "", concat_ws("?", base_url, query))


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``listed`` and ``possible_hit`` to pages.

    The longest matching rule applies, and ties go to the first. If no rule matches, a page is
    blocked when its URL matches one in the first column of ``blocklist`` after canonicalization.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed, and is allowed.
    Such blocklist entries are ignored, as are duplicate entries. Duplicate pages are preserved, and
    either input may be empty. URLs are never truncated. Other columns pass through unchanged,
    unless their names collide with the added columns.
    """
    flagged_df = with_blocklist_flags(pages, blocklist, url, max_filter_bytes)
    url_col = named(url).cast("string")
    flagged_df = flagged_df.withColumns(
        {"host": extract_host(url_col), "path": extract_path(url_col)}
    )

    rule_name = lit(None).cast("string")
    verdict = when(col("listed"), "block").otherwise("allow")
    for rule in reversed(sorted(rules, key=lambda r: -len(r.name))):
        is_match = rule.fits(col("host"), col("path"))
        rule_name = when(is_match, rule.name).otherwise(rule_name)
        verdict = when(is_match, rule.verdict).otherwise(verdict)
    return flagged_df.withColumns({"rule": rule_name, "verdict": verdict})


def with_blocklist_flags(
    pages: DataFrame,
    blocklist: DataFrame,
    url: str = "url",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``listed`` (exact blocklist membership) and ``possible_hit`` (Bloom filter result)."""
    key_col, block_col, found_col = (
        unique_column_name(pages, base) for base in ("key", "block", "found")
    )
    entries = blocklist.select(
        canonicalize_url(named(blocklist.columns[0]).cast("string")).alias(key_col)
    )
    entries = store(entries.dropna().distinct(), "listed-urls")
    filter_bytes = min(entries.count() * BITS_PER_URL // 8, max_filter_bytes)
    n_blocks = max(1, filter_bytes // (8 * WORDS_PER_BLOCK))

    block_index, masks = _bloom_filter_bits(col(key_col), n_blocks)
    words = array(*map(bit_or, masks)).alias("words")
    bloom_df = (
        entries.groupBy(block_index.alias("number"))
        .agg(words)
        .select(struct("*").alias(block_col))
    )
    bit_checks = (
        col(block_col)["words"][n].bitwiseAND(mask) != 0 for n, mask in enumerate(masks)
    )
    is_hit = coalesce(reduce(and_, bit_checks, col(key_col).isNotNull()), lit(False))
    # The explode generator stops Spark from recomputing the canonical URL at every reference.
    keyed_df = pages.withColumn(
        key_col, explode(array(canonicalize_url(named(url).cast("string"))))
    )
    probed_df = (
        keyed_df.join(
            broadcast(bloom_df), block_index == col(block_col)["number"], "left"
        )
        .withColumn("possible_hit", is_hit)
        .drop(block_col)
    )

    misses_df = (
        probed_df.filter(~col("possible_hit"))
        .drop(key_col)
        .withColumn(found_col, lit(False))
    )
    hits_df = probed_df.filter("possible_hit")
    verified_df = salted_join(
        hits_df, entries.withColumn(found_col, lit(True)), [key_col], "left"
    ).drop(key_col)
    return (
        misses_df.union(verified_df)
        .withColumn("listed", coalesce(found_col, lit(False)))
        .drop(found_col)
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, f"://{pattern}", 1), lit(""))


def _bloom_filter_bits(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit mask for each word in the block."""
    bits_hash = xxhash64(key, lit("bits"))
    one = lit(1).cast("bigint")
    positions = (
        shiftright(bits_hash, 6 * n).bitwiseAND(63) for n in range(WORDS_PER_BLOCK)
    )
    masks = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return pmod(xxhash64(key), lit(n_blocks)), masks
