"""Tests for the helpers shared by all corpus operators."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.llm.corpora import make_documents
from waybill.llm.corpus import (
    KEY,
    join_results,
    checkpoint_step,
    group_totals,
    keyed_texts,
)
from waybill.llm.tasks import chunk_batches
from waybill.llm.tokens.memo import MemoCache


def test_checkpoint_step_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    counts_df = checkpoint_step(spark.range(1000).groupBy(F.col("id") % 7).count())
    assert list_shuffle_files() <= files_before
    assert len(counts_df.collect()) == 7


def test_group_totals_supports_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(1000))
    )
    joined_df = df.join(group_totals(df, "key", F.count("*").alias("size")), "key").agg(
        F.max("size"), F.max("id")
    )
    assert joined_df.collect() == [(99_000, 99_999)]
    assert "skew=true" in get_physical_plan(joined_df)


def test_join_results_does_not_shuffle_unused_text_column(spark):
    docs = checkpoint_step(make_documents(spark, [(1, "text")]))
    joined_df = join_results(docs, keyed_texts(docs).select(*KEY), "found").drop("text")
    exchanges = [
        node
        for node in get_physical_plan(joined_df, "formatted").split("\n\n")
        if ") Exchange\n" in node
    ]
    assert exchanges and not any("text#" in node for node in exchanges)


def test_chunk_batches_limits_chunk_size_without_splitting_texts():
    texts = ["x" * 300_000] * 9 + ["", "y" * 5_000_000, "z"]
    chunks = list(chunk_batches("text", [pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(chunk.num_rows for chunk in chunks) <= 4


def test_memo_cache_respects_capacity_and_eventually_evicts_old_keys():
    cache = MemoCache(str.upper, capacity=12)
    for i in range(500):
        assert cache[f"k{i:03d}"] == f"K{i:03d}" and len(cache) <= 3
    assert "k000" not in cache
