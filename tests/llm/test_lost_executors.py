"""Check that packed shuffles, set ids and output files are deterministic when Spark recomputes lost stages."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import DataFrame

from tests.compare import values
from tests.faults import losing_shuffle_files
from tests.llm.corpora import make_documents, random_text
from waybill.llm.dedup.substrings import remove_repeated_passages
from waybill.llm.similarity.jaccard import JaccardJoin
from waybill.llm.tokens.token_files import read_token_files, write_token_files
from waybill.session import scratch_folder


def passages(docs: DataFrame) -> DataFrame:
    return remove_repeated_passages(docs).drop("spans")


def components(docs: DataFrame) -> DataFrame:
    return JaccardJoin(docs).components()


def token_files(docs: DataFrame) -> DataFrame:
    write_token_files(docs, output_dir := scratch_folder(docs.sparkSession))
    return read_token_files(docs.sparkSession, output_dir)


@pytest.mark.parametrize("operator", [passages, components, token_files])
def test_results_are_unchanged_after_shuffle_file_loss(spark, configure, operator):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        }
    )
    rows = [
        (
            doc_id,
            f"{random_text(Random(doc_id % 25), 60)} {random_text(Random(-doc_id), 2)}",
        )
        for doc_id in range(40)
    ]
    expected = values(operator(make_documents(spark, rows)))
    with losing_shuffle_files(spark):
        assert values(operator(make_documents(spark, rows))) == expected
