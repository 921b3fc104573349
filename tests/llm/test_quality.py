"""Tests for the quality classifier and its boosted trees, evaluated by accuracy on held-out rows."""

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from waybill.llm.boosting import fit_trees
from waybill.llm.corpus import read_table
from waybill.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    is_held_out,
    score_quality,
)
from waybill.llm.quality.statistics import statistics_matrix, text_statistics
from waybill.llm.queries import quality_scores
from waybill.session import create_small_dataframe

LABELS_SCHEMA = "doc_id long, quality int"


def test_trees_learn_feature_interaction_and_match_recursive_traversal():
    rows = np.random.default_rng(1).normal(size=(6000, 5))
    labels = (rows[:, 0] * rows[:, 1] > 0.1).astype(float)
    model = fit_trees(rows[:3000], labels[:3000], trees=40, depth=4)
    assert np.mean((model.probabilities(rows[3000:]) >= 0.5) == labels[3000:]) > 0.95

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 15:
            return model.leaves[tree, node - 15]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + int(row[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    expected_margins = [
        model.prior + sum(traverse(row, tree) for tree in range(40))
        for row in rows[-20:]
    ]
    assert model.margins(rows)[-20:] == pytest.approx(expected_margins)


def test_statistics_cover_full_text_and_are_independent_of_batching():
    texts = [text or "" for _, text in edge_case_rows()]
    batch_matrix = statistics_matrix(pa.array(texts))
    assert np.isfinite(batch_matrix).all() and not batch_matrix[0].any()
    assert np.array_equal(
        batch_matrix, np.vstack([statistics_matrix(pa.array([text])) for text in texts])
    )
    statistics = text_statistics(pa.array(["a b c d.\n" + "spam " * 4]))
    assert (statistics["stutter_share"][0], statistics["finished_line_share"][0]) == (
        3 / 8,
        1 / 2,
    )


def test_drops_low_quality_documents_and_scores_edge_case_rows(spark):
    rng = Random(1)
    # The low-quality documents are synthetic.
    rows = [
        (
            n,
            random_text(rng, rng.randint(20, 200)).replace(
                " ", " " if n % 2 else "### "
            ),
        )
        for n in range(300)
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 0),
        (None, 1),
        (3, None),
        (9001, 0),
        (9007, 1),
        (77_777, 1),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows + edge_case_rows()), "score", "quality", "statistics"
    )
    model = fit_quality_model(
        docs,
        with_conflicting_columns(
            create_small_dataframe(spark, labels, LABELS_SCHEMA), "text"
        ),
        max_examples=150,
    )

    scored_rows = score_quality(docs, model).collect()
    retained_rows = drop_low_quality(docs, model).collect()
    assert Counter(row[:2] for row in scored_rows) == Counter(rows + edge_case_rows())
    assert (
        all(0 <= row.score <= 1 for row in scored_rows)
        and len({row.score for row in scored_rows if not row.text}) == 1
    )
    assert Counter(row[:2] for row in retained_rows) == Counter(
        row[:2] for row in scored_rows if row.score >= 0.5
    )
    assert {row.doc_id for row in retained_rows} & set(range(200, 300)) == set(
        range(201, 300, 2)
    )
    assert_conflicting_columns_preserved(scored_rows + retained_rows)


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(
        make_documents(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(make_documents(spark, []), model).collect() == []
    assert (
        score_quality(make_documents(spark, [(1, "text")]), model).first().score == 0.5
    )


def test_report_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path
):
    source = data_dir / "sf0.01"
    labels = read_table(spark, str(source), "labels")
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(source / "documents.parquet")

    report = sorted(quality_scores(spark, str(source)).collect())
    assert report == sorted(quality_scores(spark, str(tmp_path)).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in report
    )
    true_labels = dict(labels.select("doc_id", "quality").collect())
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in report
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.97


def test_model_trained_on_small_sample_generalizes_to_larger_corpus(spark, data_dir):
    small_source, large_source = (str(data_dir / name) for name in ("sf0.01", "sf0.1"))
    model = fit_quality_model(
        read_table(spark, small_source, "documents"),
        read_table(spark, small_source, "labels"),
    )
    labelled_df = read_table(spark, large_source, "documents").join(
        read_table(spark, large_source, "labels"), "doc_id"
    )
    misclassified_df = score_quality(labelled_df, model).filter(
        (F.col("score") >= 0.5) != (F.col("quality") == 1)
    )
    assert misclassified_df.count() < 0.005 * labelled_df.count()
