"""Heuristic quality rules, evaluated once per document and stored as a bitmask of failures.

The results table omits the text, so a new policy or ablation reads only a few bytes per document.
Policies are masks over the failure bits, and an ablation is one aggregation by distinct bitmask.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from filinglake.llm.measurements import with_text_metrics
from filinglake.llm.tasks import named, store

# Maps each rule name to its failure condition. A rule's position determines its bit, and stored
# results depend on that: only append new rules, and never change or remove existing ones.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "exclamations": "100 * n_exclamations > 30 * n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_digits": "100 * n_digits > 30 * word_chars",
    "short_lines": "n_words < 3 * n_lines",
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names. Raises ``ValueError`` for an unknown name."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class FilterPolicy:
    """Keeps documents that fail no ``fatal`` rules and at most ``tolerance`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        n_minor = bit_count(failures.bitwiseAND(rules_to_bitmask(self.minor)))
        return (failures.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            n_minor <= self.tolerance
        )


BASE_POLICY = FilterPolicy("base-1", ("too_short", "repeated_phrases"))
WEB_POLICY = FilterPolicy(
    "web-1",
    fatal=(*BASE_POLICY.fatal, "symbols", "shouting", "exclamations", "stuttering"),
    minor=("odd_word_length", "repeated_lines", "mostly_digits", "short_lines"),
    tolerance=1,
)
STRICT_POLICY = FilterPolicy("strict-1", WEB_POLICY.fatal + WEB_POLICY.minor)


def evaluate_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add metrics computed over the full text, and a ``failures`` bitmask of the failed rules.

    Null or empty text fails only ``too_short``. Rows are evaluated independently, so null ids and
    duplicates are preserved and empty input gives empty output. There is no text length limit.
    Other columns pass through unless their names collide with the added columns.
    """
    bits = (
        when(expr(condition), rules_to_bitmask([rule])).otherwise(0)
        for rule, condition in RULES.items()
    )
    return with_text_metrics(docs, text_col).withColumn(
        "failures", sum(bits, lit(0).cast("bigint"))
    )


def write_rule_results(
    docs: DataFrame,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write each row's id, text metrics and failure bitmask, and return the written table.

    ``path`` must not already exist. If omitted, results go to the shared scratch directory.
    """
    results_df = evaluate_rules(
        docs.select(named(id_col), named(text_col)), text_col
    ).drop(text_col)
    if path is None:
        return store(results_df, "ledger")
    results_df.write.parquet(path)
    return docs.sparkSession.read.schema(results_df.schema).parquet(path)


def apply_policy(results_df: DataFrame, policy: FilterPolicy = WEB_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and a comma-separated ``failed_rules``."""
    failures = col("failures")
    failed_rules = (
        when(failures.bitwiseAND(rules_to_bitmask([rule])) != 0, rule) for rule in RULES
    )
    return results_df.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: FilterPolicy = WEB_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, with their columns unchanged. Requires no shuffle."""
    evaluated_df = evaluate_rules(
        docs.select(struct("*").alias("row"), named(text_col).alias("text"))
    )
    return evaluated_df.filter(policy.keeps(col("failures"))).select("row.*")


def compute_rule_ablations(
    results_df: DataFrame, policies: Sequence[FilterPolicy] = (WEB_POLICY,)
) -> DataFrame:
    """Return one row of ablation statistics per policy and rule, or no rows for empty input.

    ``n_failing`` documents fail the rule. Disabling it would keep ``n_rescued`` of them, totalling
    ``words_rescued`` words, in addition to ``n_kept``. ``always_with`` is the bitwise AND of the
    failing documents' bitmasks, so any other bit set there identifies a rule that subsumes this one.
    """
    bitmask_counts_df = results_df.groupBy("failures").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failures = col("failures")
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            (failures.bitwiseAND(rules_to_bitmask([rule])) != 0).alias("fails"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~rules_to_bitmask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    ]

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    kept_only_without_rule = col("kept_without") & ~col("kept")
    return (
        bitmask_counts_df.select("*", inline(array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("n_docs", col("kept")).alias("n_kept"),
            sum_if("n_docs", col("fails")).alias("n_failing"),
            sum_if("n_docs", kept_only_without_rule).alias("n_rescued"),
            sum_if("n_words", kept_only_without_rule).alias("words_rescued"),
            bit_and(when(col("fails"), failures)).alias("always_with"),
        )
    )
