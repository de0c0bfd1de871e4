"""Change detection and upserts for incremental loads. The latest load always takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, struct, when

from filinglake.functions.figures import all_not_null, max_value_where
from filinglake.operators.casting import cast_valid_rows, is_accepted, cast_errors
from filinglake.operators.skew import salted_join
from filinglake.schemas import (
    COLUMN_TYPES,
    CORRECTION_KEYS,
    FIGURE_KEY,
    QUARTER_COLUMN,
    REQUIRED_COLUMNS,
)

SUBMISSION_TYPES = {name: COLUMN_TYPES["sub"][name] for name in REQUIRED_COLUMNS["sub"]}


def unusable_submissions(raw_sub: DataFrame) -> DataFrame:
    """Return the raw submissions that cannot be upserted, unchanged, with a ``reason`` column."""
    reason = when(col("adsh").isNull(), "adsh is missing").when(
        ~is_accepted(SUBMISSION_TYPES), "cik or sic is not an integer"
    )
    return raw_sub.withColumn("reason", reason).filter(col("reason").isNotNull())


def detect_submission_changes(existing_df: DataFrame, raw_sub: DataFrame) -> DataFrame:
    """Return new and changed submissions, with ``action`` set to inserted or updated.

    Duplicates within a load are resolved by the greatest name, then cik, then sic, so the result
    is deterministic regardless of row order.
    """
    latest_df = (
        cast_valid_rows(
            raw_sub.filter(col("adsh").isNotNull()), SUBMISSION_TYPES, "loaded_at"
        )
        .groupBy("adsh")
        .agg(F.max(struct("loaded_at", "name", "cik", "sic")).alias("winner"))
        .select("adsh", "winner.cik", "winner.name", "winner.sic")
    )
    attributes = struct("cik", "name", "sic")
    action = when(col("old").isNull(), "inserted").when(
        col("old") != attributes, "updated"
    )
    return (
        latest_df.join(
            existing_df.select("adsh", attributes.alias("old")), "adsh", "left"
        )
        .select(*latest_df.columns, action.alias("action"))
        .filter(col("action").isNotNull())
    )


def get_valid_corrections(raw_df: DataFrame, kind: str) -> DataFrame:
    """Cast the raw rows that have a non-null key and valid fields, keeping ``loaded_at``."""
    keyed_df = raw_df.filter(all_not_null(*CORRECTION_KEYS[kind]))
    return cast_valid_rows(keyed_df, COLUMN_TYPES[kind], QUARTER_COLUMN, "loaded_at")


def get_rejected_corrections(raw_df: DataFrame, kind: str) -> DataFrame:
    """Return the raw rows with a null key or cast errors, adding ``reason`` and ``reasons``."""
    has_key = all_not_null(*CORRECTION_KEYS[kind])
    types = COLUMN_TYPES[kind]
    reason = when(has_key, "a field cannot be typed").otherwise("the key is missing")
    rejected_df = raw_df.filter(~(has_key & is_accepted(types)))
    return rejected_df.withColumns({"reason": reason, "reasons": cast_errors(types)})


def filter_latest_load(corrections: DataFrame, kind: str) -> DataFrame:
    """Keep each key's rows from the latest load containing that key, including duplicates."""
    keys = CORRECTION_KEYS[kind]
    latest_loads = corrections.groupBy(keys).agg(F.max("loaded_at").alias("loaded_at"))
    latest_df = salted_join(
        corrections, latest_loads, [*keys, "loaded_at"], "left_semi"
    )
    return latest_df.select(corrections.columns)


def replace_by_key(
    target_df: DataFrame, keys: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Drop the rows of ``target_df`` that match the distinct ``keys``, then append ``new_df``."""
    unchanged_df = salted_join(target_df, keys, keys.columns, "left_anti").select(
        target_df.columns
    )
    return unchanged_df.union(new_df.select(target_df.columns))


def figure_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between two snapshots of figures.

    Duplicate keys within a snapshot are deduplicated by taking the maximum value.
    """
    is_old = col("is_old")
    combined_df = old_df.select(
        *FIGURE_KEY, "value", lit(True).alias("is_old")
    ).unionByName(new_df.select(*FIGURE_KEY, "value", lit(False).alias("is_old")))
    old_value = max_value_where(is_old)
    new_value = max_value_where(~is_old)
    action = (
        when(~bool_or(is_old), "insert")
        .when(bool_and(is_old), "delete")
        .when(~old_value.eqNullSafe(new_value), "update")
    )
    return (
        combined_df.groupBy(*FIGURE_KEY)
        .agg(
            action.alias("action"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        .filter(col("action").isNotNull())
    )
