"""Text quality classifier: boosted trees over text statistics, trained on a bounded sample and applied to all texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import flatten_list_array, to_list_array
from waybill.llm.boosting import BoostedTrees, fit_trees
from waybill.llm.corpus import text_or_empty, unused_column_name
from waybill.llm.quality.statistics import statistics_matrix
from waybill.llm.tasks import map_column

_HASH_RANGE = 1 << 40
# Low-quality text usually affects many features. Using few per tree also catches text that affects only some.
_FEATURE_FRACTION = 0.1


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, the third of ids reserved for evaluation. False for null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 200,
    depth: int = 3,
) -> BoostedTrees:
    """Train a model to predict each ``doc_id``'s ``quality`` label (0 or 1) from its text alone.

    At most ``max_examples`` labelled ids are sampled by hash, and only their features are collected to the driver.
    Labels with a null id or value are ignored. Each id yields one example: multiple labels are averaged, and one of
    its texts is chosen deterministically. If no document is labelled, the model predicts 0.5 for every text.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = statistics_matrix(texts)
        return to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    labelled = docs.select("doc_id", "text").join(
        F.broadcast(_sample_labels(labels, max_examples)), "doc_id"
    )
    features = map_column(
        docs.sparkSession, extract_features, text_or_empty(), "array<float>"
    )
    with_features = labelled.select("doc_id", "quality", features.alias("statistics"))
    examples = with_features.groupBy("doc_id", "quality").agg(
        F.min("statistics").alias("statistics")
    )
    table = examples.toArrow().sort_by("doc_id")
    values, widths = flatten_list_array(table["statistics"])
    matrix = values.reshape(len(widths), widths.max(initial=0))
    return fit_trees(
        matrix,
        table["quality"].to_numpy(),
        n_trees,
        depth,
        feature_share=_FEATURE_FRACTION,
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the predicted probability that the text is high quality.

    The score depends only on the full text, so duplicate texts score equally. Null text is treated as empty.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(statistics_matrix(texts)))

    return docs.withColumn(
        output_col,
        map_column(docs.sparkSession, score_texts, text_or_empty(), "double"),
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``min_score``, unchanged."""
    score_col = unused_column_name(docs)
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Return the mean label for each of the ``size`` ids with the lowest hashes.

    A prefilter limits the single-task sort to about twice that many rows.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("double").alias("quality")
    ).dropna()
    per_id = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    return (
        per_id.filter(sample_key < 2 * size / max(per_id.count(), 1))
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )
