"""Tests for the corpus pipeline, using sample documents with injected test cases."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from waybill.llm.corpus import checkpoint_step, read_table
from waybill.llm.tokens.byte_bpe import decode


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, data_dir, tmp_path
):
    source, rng = str(data_dir / "sf0.01"), Random(1)
    sample_df = read_table(spark, source, "documents")
    high_quality_df = sample_df.join(
        read_table(spark, source, "labels").filter("quality = 1"), "doc_id"
    ).filter("lang = 'en'")
    words = high_quality_df.orderBy(F.desc("n_chars"), "doc_id").first().text.split()

    def make_lines(count: int, words_per_line: int = 40) -> str:
        return "\n".join(
            " ".join(rng.choices(words, k=words_per_line)).rstrip(".,") + "."
            for _ in range(count)
        )

    # Build synthetic documents from the sample's vocabulary.
    shared_lines = make_lines(3)
    unique_lines = make_lines(4)
    long_line = make_lines(1, 200)
    benchmark_text = read_table(spark, source, "benchmark").first().text
    expected = {-9: f"{make_lines(3)}\n{shared_lines}", -8: unique_lines, -7: long_line}
    injected = expected | {
        -8: f"{shared_lines}\n{unique_lines}",
        -6: expected[-9],
        -5: f"{long_line} So it is.",
        -4: f"{make_lines(4)} {benchmark_text}",
    }
    injected[-3] = "\n".join([make_lines(1, 20).upper().replace(" ", "!! ")] * 8)
    injected_df = make_documents(spark, list(injected.items())).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    sample_df.unionByName(injected_df, allowMissingColumns=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(data_dir / "sf0.01" / name)

    result = run(spark, str(tmp_path))
    assert result.filter("NOT lossless").count() == 0
    rows = decode(result).drop("token_ids").collect()
    assert {
        row.doc_id: row.decoded.decode() for row in rows if row.doc_id < 0
    } == expected
    assert all(row.n_chars == len(row.decoded.decode()) for row in rows)
    assert 0.6 < len(rows) / sample_df.count() < 0.9


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, data_dir):
    source = str(data_dir / "sf0.001")
    docs = checkpoint_step(
        with_conflicting_columns(
            make_documents(spark, edge_case_rows()), "score", "n_lines", "n_removed"
        )
    )
    dropped_counts = {}
    for name, stage in STAGES:
        rows = stage(spark, docs, source).collect()
        assert stage(spark, docs.limit(0), source).collect() == []
        assert_conflicting_columns_preserved(rows)
        assert name == "byte_bpe" or Counter(rows) <= Counter(docs.collect())
        dropped_counts[name] = len(edge_case_rows()) - len(rows)
    del dropped_counts["quality_classifier"]
    assert dropped_counts == {
        "line_dedup": 0,
        "jaccard_join": 1,
        "decontamination": 0,
        "byte_bpe": 0,
    }
