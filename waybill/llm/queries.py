"""Queries that run each operator with default settings on a full table in ``source``, hashing long outputs.

The results are small enough to compare across runs, clusters and library versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.archives.warc import read_warc, write_warc
from waybill.llm.corpus import read_table, text_or_empty
from waybill.llm.dedup.decontamination import flag_contaminated
from waybill.llm.dedup.lines import remove_repeated_lines
from waybill.llm.dedup.substrings import remove_repeated_passages
from waybill.llm.pii.redaction import redact_personal_data
from waybill.llm.pii.spans import BASE_KINDS
from waybill.llm.quality.classifier import fit_quality_model, is_held_out, score_quality
from waybill.llm.search.top_k import top_k_inner_products
from waybill.llm.similarity.jaccard import JaccardJoin
from waybill.llm.tokens.byte_bpe import round_trip
from waybill.llm.tokens.token_files import read_token_files, write_token_files
from waybill.session import scratch_folder


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 35-word passages and report each document's total and removed word counts.

    ``kept_sha256`` is the SHA-256 of the remaining text with whitespace normalised to single spaces.
    """
    normalised_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeated_passages(_read_documents(spark, source))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""
    base_spans = F.filter("spans", lambda span: span.probability.isNull())

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return redact_personal_data(_read_documents(spark, source)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen runs of three or more lines, and return each document's text and line counts."""
    return remove_repeated_lines(_read_documents(spark, source)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def byte_bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded bytes."""
    decoded_sha256 = F.sha2("decoded", 256).alias("decoded_sha256")
    return round_trip(_read_documents(spark, source)).select(
        "doc_id", "n_tokens", "ids_sha256", decoded_sha256
    )


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to temporary WARC files and read back each record's type, payload size and digest."""
    folder = scratch_folder(spark)
    write_warc(read_table(spark, source, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_files_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write temporary token files and read back each document's offset, token count and CRC-32."""
    folder = scratch_folder(spark)
    write_token_files(_read_documents(spark, source), folder)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return read_token_files(spark, folder).select(
        "doc_id", "start", n_tokens, "ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, source, "embeddings")
    return top_k_inner_products(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with changed parameters, and identify the items."""
    return flag_contaminated(
        _read_documents(spark, source), read_table(spark, source, "benchmark")
    ).drop("text")


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at Jaccard similarity >= 0.8."""
    components = JaccardJoin(_read_documents(spark, source)).components()
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained without the held-out third."""
    docs = _read_documents(spark, source)
    model = fit_quality_model(
        docs, read_table(spark, source, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
