"""Read and write a tokenized corpus as entropy-coded binary files, sorted by document id.

A corpus folder contains ``frequencies.bin``, the frequency table shared by all blocks; ``part-*.rans``, the blocks; and
``index``, a Parquet table with each block's file offset and global token offset. The index is written last, and the
folder is readable only once it exists. It lets any task decode any block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.binary_files import create_file, create_output_folder, open_file
from waybill.llm.corpus import checkpoint_step, text_or_empty
from waybill.llm.tasks import map_column, chunk_batches, prepare_workers
from waybill.llm.tokens.blocks import ids_crc32, pack_block, unpack_block
from waybill.llm.tokens.rans import FrequencyTable
from waybill.llm.tokens.vocabularies import broadcast_vocabulary, vocabulary_path
from waybill.llm.tokens.word_tokenizer import WordTokenizer
from waybill.operators.sizing import get_shuffle_partitions
from waybill.sources.files import Folder

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_TABLE_FILE = "frequencies.bin"
_BLOCK_SCHEMA = "file string, offset long, size long, start long, n_tokens long"


@lru_cache(maxsize=1)
def _tokenizer(definition: bytes, end_id: int) -> WordTokenizer:
    """Return one tokenizer per worker process, so its cache is reused across tasks."""
    return WordTokenizer(definition, end_id)


def write_token_files(
    docs: DataFrame,
    target: str,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, write them to the new folder ``target``, and return the index.

    Documents are sorted by ascending id, with nulls last and ties broken deterministically. Duplicate rows are kept,
    and null or empty text is stored as just ``end_id``. A block is flushed once it reaches ``block_tokens`` tokens, so
    a very long document produces an oversized block. Other columns are not stored.

    The frequency table needs corpus-wide counts, so the token ids are checkpointed until it has been built.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, target)
    definition = broadcast_vocabulary(
        spark, tokenizer_path or vocabulary_path(DEFAULT_TOKENIZER)
    )
    tokenized_df = _tokenise_in_order(docs, definition, end_id)
    id_type = _tokenizer(definition.value, end_id).id_type
    table = FrequencyTable.from_counts(_count_tokens(tokenized_df, id_type))
    uri = folder.uri
    folder.create_bytes(_TABLE_FILE, table.to_bytes())

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_serial, documents in _iter_consecutive_runs(batches):
            blocks = _group_into_blocks(documents, id_type, block_tokens)
            yield pa.RecordBatch.from_pylist(
                _write_blocks(blocks, table, uri, f"part-{first_serial:016x}.rans")
            )

    _with_global_offsets(
        checkpoint_step(tokenized_df.mapInArrow(write_files, _BLOCK_SCHEMA))
    ).write.parquet(f"{target}/index")
    return _read_index(spark, target)


def read_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``token_ids`` and ``ids_crc32``.

    Blocks are decoded in parallel. A corrupt block fails the job with ``CorruptTokenFile``.
    """
    prepare_workers(spark)
    folder = Folder(spark, source)
    table = FrequencyTable.from_bytes(folder.read_bytes(_TABLE_FILE))
    uri = folder.uri

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{uri}/{entry['file']}") as file:
                doc_ids, token_ids = unpack_block(
                    table, file.read_at(entry["size"], entry["offset"])
                )
            starts = token_ids.offsets.to_numpy()[:-1].astype(np.int64)
            checksums = list(
                map(ids_crc32, np.split(token_ids.values.to_numpy(), starts[1:]))
            )
            columns = [doc_ids, entry["start"] + starts, token_ids, checksums]
            yield pa.record_batch(
                columns, ["doc_id", "start", "token_ids", "ids_crc32"]
            )

    index_df = _read_index(spark, source).repartition(
        get_shuffle_partitions(spark), "file", "offset"
    )
    return index_df.mapInArrow(
        read_blocks, "doc_id long, start long, token_ids array<int>, ids_crc32 long"
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/index")


def _tokenise_in_order(
    docs: DataFrame, definition: Broadcast[bytes], end_id: int
) -> DataFrame:
    """Tokenize into ``serial, doc_id, ids``. Serial numbers follow storage order, with gaps between partitions."""

    def encode_texts(texts: pa.Array) -> pa.Array:
        return _tokenizer(definition.value, end_id).encode(texts)

    # Salt the sort key with the input partition id so range partitioning can split large groups of identical rows.
    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty(), F.spark_partition_id()
    )
    sorted_df = texts_df.toDF("doc_id", "text", "origin").orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    )
    ids = map_column(docs.sparkSession, encode_texts, F.col("text"), "binary")
    return checkpoint_step(
        sorted_df.select(
            F.monotonically_increasing_id().alias("serial"), "doc_id", ids.alias("ids")
        )
    )


def _count_tokens(tokenized_df: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Count each token id across the corpus. Each task shuffles, and the driver collects, at most one row per id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches("ids", batches):
            counts = np.bincount(
                np.frombuffer(b"".join(chunk["ids"].to_pylist()), id_type)
            )
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    partial_counts = tokenized_df.select("ids").mapInArrow(count_ids, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), minlength=1)


def _iter_consecutive_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    """Yield ``(first_serial, rows)`` per run of consecutive serials. A task may read several runs, in any order."""
    rows = enumerate(
        row for chunk in chunk_batches("ids", batches) for row in chunk.to_pylist()
    )
    for _, run in groupby(
        rows, lambda indexed_row: indexed_row[1]["serial"] - indexed_row[0]
    ):
        _, first = next(run)
        yield first["serial"], chain([first], (row for _, row in run))


def _group_into_blocks(
    documents: Iterable[dict], id_type: np.dtype, block_tokens: int
) -> Iterator[list[tuple]]:
    """Group ``(doc_id, ids)`` pairs into blocks, flushing each once it reaches ``block_tokens`` tokens."""
    block, num_tokens = [], 0
    for document in documents:
        block.append(
            (document["doc_id"], ids := np.frombuffer(document["ids"], id_type))
        )
        if (num_tokens := num_tokens + len(ids)) >= block_tokens:
            yield block
            block, num_tokens = [], 0
    if block:
        yield block


def _write_blocks(
    blocks: Iterable[list[tuple]], table: FrequencyTable, folder_uri: str, name: str
) -> list[dict]:
    """Write blocks to one file and return their index entries, with ``start`` relative to that file."""
    entries, offset, start = [], 0, 0
    with create_file(folder_uri, name) as file:
        for block in blocks:
            doc_ids, token_ids = zip(*block)
            lengths, ids = np.array(list(map(len, token_ids))), np.concatenate(
                token_ids
            )
            size = file.write(
                pack_block(table, pa.array(doc_ids, pa.int64()), lengths, ids)
            )
            entries.append(
                {
                    "file": name,
                    "offset": offset,
                    "size": size,
                    "start": start,
                    "n_tokens": len(ids),
                }
            )
            offset, start = offset + size, start + len(ids)
    return entries


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    """Add the token count of all preceding files to ``start``. The unpartitioned window sees only one row per file."""
    totals = index_df.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "file",
        (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"),
    )
    return (
        index_df.join(offsets, "file")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("before")
    )
