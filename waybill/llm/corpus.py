"""Document keys, and helpers for joining per-document results back to a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.session import materialize, overridden

# Documents are keyed by ID and text hash, so rows with null or duplicate IDs can still be distinguished.
# Unlike a hash of the text alone, this composite key also avoids skew when a text has many duplicates.
KEY = ("key_id", "key_hash")
KEY_SCHEMA = "key_id long, key_hash long"

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``source``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> list[Column]:
    """Build the ``KEY`` columns, which sort documents by ID with nulls last."""
    doc_id = F.col("doc_id").cast("long")
    values = F.coalesce(doc_id, F.lit(_MAX_ID)), F.xxhash64(doc_id, text_or_empty())
    return [value.alias(name) for name, value in zip(KEY, values)]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``KEY`` and ``text``, replacing null text with an empty string."""
    return docs.select(*document_key(), text_or_empty().alias("text"))


def unused_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df`` or with ``reserved``."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    return next(
        name
        for suffix in range(len(used_names) + 1)
        if (name := f"_work{suffix}") not in used_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    name = unused_column_name(df)
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def join_results(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left-join ``results``, which must be unique by ``KEY``, as the struct column ``name`` (null if unmatched).

    Results grow with the corpus, so this uses a shuffle hash join. They are the build side, and no text has to be sorted.
    """
    return _join_by_key(docs, results.hint("shuffle_hash"), name, "left")


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``KEY`` is in ``keys``."""
    return _join_by_key(docs, keys.select(*KEY), unused_column_name(docs), "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``KEY`` is not in ``keys``."""
    return _join_by_key(docs, keys.select(*KEY), unused_column_name(docs), "left_anti")


def _join_by_key(docs: DataFrame, other: DataFrame, name: str, how: str) -> DataFrame:
    # Compute the join key up front, so that the text is shuffled only if it is used downstream.
    key = unused_column_name(docs, name)
    keyed_docs = docs.withColumn(key, F.struct(*document_key()))
    struct_df = other.select(F.struct("*").alias(name))
    return keyed_docs.join(
        struct_df, [F.col(key)[field] == F.col(name)[field] for field in KEY], how
    ).drop(key)


def group_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``key``, for joining back to a DataFrame that may be skewed on that key.

    Spark splits a skewed join only if both sides come directly from a shuffle. Deriving the key from an aggregate hides
    the existing partitioning from the planner, which forces that shuffle.
    """
    return (
        df.groupBy(F.col(key).alias("_group"))
        .agg(F.max(key).alias(key), *aggregates)
        .drop("_group")
    )


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, and clean up the shuffle files used to compute it.

    Later steps then survive executor loss without recomputing this one, and disks hold only one step's shuffle at a time.
    """
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df)
