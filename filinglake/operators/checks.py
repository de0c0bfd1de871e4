"""Declarative data-quality checks. Each check returns its violations and passes if there are none.

Input tables may be pre-aggregated, with ``ROW_COUNT_COLUMN`` holding the number of source rows
that each row represents.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from filinglake.operators.skew import replicate_rows
from filinglake.schemas import ACCEPTED_QTRS
from filinglake.scratch import materialize
from filinglake.session import run_concurrently, union_all

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

ROW_COUNT_COLUMN = "_copies"


@dataclass(frozen=True)
class Check:
    """A check on one column. ``severity`` is the status reported on violation: fail or warn."""

    name: ClassVar[str]
    table: str
    column: str
    severity: str = field(default="fail", kw_only=True)

    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per violation."""
        raise NotImplementedError

    def tally(self, tables: Tables) -> tuple[DataFrame, Column]:
        """Return a DataFrame and an aggregate expression over it that counts the violations.

        Checks that return the same DataFrame are evaluated in a single pass.
        """
        return self.violations(tables), count("*")


@dataclass(frozen=True)
class NotNull(Check):
    """Reports each row in which the column is null."""

    name = "not_null"

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(col(self.column).isNull())

    def tally(self, tables: Tables) -> tuple[DataFrame, Column]:
        df = tables[self.table]
        return df, zeroifnull(F.sum(when(df[self.column].isNull(), _copies(df))))


@dataclass(frozen=True)
class Unique(Check):
    """Reports each duplicated non-null ``value`` with its row count, ``n_rows``."""

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        non_null_df = tables[self.table].filter(col(self.column).isNotNull())
        return _value_counts(non_null_df, self.column).filter(col("n_rows") > 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Reports each non-null ``value`` not in ``values`` with its row count, ``n_rows``."""

    name = "accepted_values"
    values: tuple

    def violations(self, tables: Tables) -> DataFrame:
        invalid_df = tables[self.table].filter(~col(self.column).isin(*self.values))
        return _value_counts(invalid_df, self.column)


@dataclass(frozen=True)
class References(Check):
    """Reports each row whose foreign key is null or missing from the same column of ``parent``."""

    name = "references"
    parent: str

    def violations(self, tables: Tables) -> DataFrame:
        return replicate_rows(self._orphan_keys(tables), "n_rows").drop("copy")

    def tally(self, tables: Tables) -> tuple[DataFrame, Column]:
        return self._orphan_keys(tables), zeroifnull(F.sum("n_rows"))

    def _orphan_keys(self, tables: Tables) -> DataFrame:
        """Find orphan keys, aggregating first so only distinct keys are shuffled and joined."""
        key_counts = _value_counts(tables[self.table], self.column).toDF(
            self.column, "n_rows"
        )
        parent_keys = tables[self.parent].select(self.column).distinct()
        return key_counts.join(parent_keys, self.column, "left_anti")


@dataclass(frozen=True)
class ColumnExists(Check):
    """Reports one violation if the schema lacks the column (case-insensitive). Reads no data."""

    name = "column_exists"

    def violations(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        is_missing = self.column.lower() not in map(str.lower, df.columns)
        violation_df = df.sparkSession.range(int(is_missing), numPartitions=1)
        return violation_df.select(lit(self.column).alias("column_name"))


_AGGREGATABLE_CHECKS = (NotNull, Unique, AcceptedValues, References)

# A filing has many figures and facts, so the uniqueness checks on those two tables only warn.
MODEL_CHECKS = (
    NotNull("stg_num", "adsh"),
    NotNull("stg_num", "tag"),
    NotNull("stg_num", "value"),
    Unique("stg_num", "adsh", severity="warn"),
    AcceptedValues("stg_num", "qtrs", ACCEPTED_QTRS),
    References("stg_num", "adsh", parent="stg_sub"),
    NotNull("stg_pre", "adsh"),
    NotNull("stg_pre", "tag"),
    NotNull("stg_sub", "adsh"),
    NotNull("stg_sub", "cik"),
    NotNull("stg_sub", "sic"),
    Unique("stg_sub", "adsh"),
    ColumnExists("stg_sub", "sic"),
    NotNull("fact_balance_sheet", "adsh"),
    NotNull("fact_balance_sheet", "tag"),
    NotNull("fact_balance_sheet", "value"),
    Unique("fact_balance_sheet", "adsh", severity="warn"),
    NotNull("fact_income_statement", "adsh"),
    NotNull("fact_income_statement", "value"),
    NotNull("fact_cashflow", "adsh"),
    NotNull("fact_cashflow", "value"),
)


def quality_report(tables: Tables, checks: Sequence[Check] = MODEL_CHECKS) -> DataFrame:
    """Run the checks and return one row for each, with its ``failures`` count and ``status``.

    The status is ``pass`` if there are no violations, and the check's severity otherwise. A check
    whose table or column is missing gets the status ``error`` and does not block the others. Each
    table is scanned once, regardless of how many checks it has.
    """
    spark = next(iter(tables.values())).sparkSession
    tasks = (partial(_pre_aggregate, name, df, checks) for name, df in tables.items())
    aggregated = dict(zip(tables, run_concurrently(spark, tasks), strict=True))
    empty_df = spark.range(0)
    results_by_input = defaultdict(list)
    for check in checks:
        try:
            df, failures = check.tally(
                aggregated if isinstance(check, _AGGREGATABLE_CHECKS) else tables
            )
        except (AnalysisException, KeyError) as error:
            logger.error("Cannot run %s: %s", check, error)
            df, failures = empty_df, F.max("id")
        results_by_input[df].append(_check_result_struct(check, failures))
    return union_all(
        df.agg(array(*results).alias("outcomes")).select(inline("outcomes"))
        for df, results in results_by_input.items()
    )


def iter_violations(
    check_type: type[Check], tables: Tables, checks: Sequence[Check] = MODEL_CHECKS
) -> Iterator[DataFrame]:
    """Yield the violations of each ``check_type`` check on the given tables, labelled with
    ``table_name`` and ``column_name``.
    """
    for check in checks:
        if isinstance(check, check_type) and check.table in tables:
            yield check.violations(tables).select(*_label_columns(check), "*")


def _pre_aggregate(name: str, rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count rows grouped by the value-checked columns and null flags for the null-checked ones.

    A table with only null checks is returned unchanged, since those already run in a single pass.
    """
    value_cols, null_cols = set(), set()
    for check in checks:
        if isinstance(check, _AGGREGATABLE_CHECKS) and name in (
            check.table,
            getattr(check, "parent", None),
        ):
            (null_cols if isinstance(check, NotNull) else value_cols).add(
                check.column.lower()
            )
    keys = [rows[column] for column in rows.columns if column.lower() in value_cols]
    if not keys:
        return rows
    null_only_cols = (
        column for column in rows.columns if column.lower() in null_cols - value_cols
    )
    keys += [
        when(rows[column].isNotNull(), True).alias(column) for column in null_only_cols
    ]
    return materialize(
        rows.groupBy(keys).agg(F.sum(_copies(rows)).alias(ROW_COUNT_COLUMN)), "counted"
    )


def _copies(rows: DataFrame) -> Column:
    return col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in rows.columns else lit(1)


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(col(column).alias("value")).agg(
        F.sum(_copies(rows)).alias("n_rows")
    )


def _label_columns(check: Check) -> list[Column]:
    return [
        lit(check.table).alias("table_name"),
        lit(check.column).alias("column_name"),
    ]


def _check_result_struct(check: Check, failures: Column) -> Column:
    status = (
        when(failures == 0, "pass")
        .when(failures > 0, check.severity)
        .otherwise("error")
    )
    return struct(
        *_label_columns(check),
        lit(check.name).alias("check_name"),
        failures.alias("failures"),
        status.alias("status"),
    )
