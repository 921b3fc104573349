"""From raw documents to token ids: filter by quality, deduplicate lines and documents, decontaminate, tokenise.

Each stage takes a session, the previous stage's output, and the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns. Ids may be null or duplicated,
texts are never truncated, and every stage accepts empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import checkpoint_step, read_table, text_or_empty
from waybill.llm.dedup.decontamination import drop_contaminated
from waybill.llm.dedup.lines import remove_repeated_lines
from waybill.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    is_held_out,
)
from waybill.llm.similarity.jaccard import drop_near_duplicates
from waybill.llm.tokens.byte_bpe import round_trip
from waybill.session import build_session, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``sf_dir`` tables. Null text is scored as empty."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(
        docs, fit_quality_model(read_table(spark, sf_dir, "documents"), labels)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and update ``n_chars`` where the text changed.

    Documents with all lines removed are dropped. Null or blank documents pass through unchanged.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("n_removed") == 0
    retained_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_lines"))
    )
    return retained_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Null and blank texts are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item, verbatim or with substituted parameters. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, their count and digest, and a ``lossless`` round-trip flag.

    No rows are dropped. Null or empty text produces no tokens.
    """
    is_lossless = F.col("decoded") == text_or_empty().cast("binary")
    return round_trip(docs).withColumn("lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to the checkpoint directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("source", help="the folder with the tables")
    parser.add_argument(
        "target", help="a new folder for the tokenised documents, as Parquet"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
