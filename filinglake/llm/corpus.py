"""Helpers for a corpus: a directory of ``documents``, ``labels`` and ``pages`` Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from filinglake.sources.dataset import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate selecting one fold, assigned by the CRC-32 of ``doc_id`` as a string."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
