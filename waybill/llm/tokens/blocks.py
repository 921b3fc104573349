"""Block format for token files. Each block contains whole documents and can be decoded independently.

All numbers are little-endian::

    magic "RNS1", CRC-32 of the header and body
    header   table checksum, documents, lanes, words, CRC-32 of the decoded ids       5 x u32
    body     lane states u64, document ids i64, token counts u32, words u32, document id validity flags u8
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from waybill.llm.arrays import lengths_to_offsets, to_list_array
from waybill.llm.tokens.rans import CorruptTokenFile, FrequencyTable

_MAGIC = b"RNS1"
_FRAME = struct.Struct("<4sI")
_HEADER = struct.Struct("<5I")
_SECTION_TYPES = ("<u8", "<i8", "<u4", "<u4", "?")


def ids_crc32(ids: np.ndarray) -> int:
    """Compute the CRC-32 of ``ids`` as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<i4", copy=False))


def pack_block(
    table: FrequencyTable, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> bytes:
    """Serialize document ids, per-document token counts and concatenated token ids into a block."""
    states, words = table.encode(ids)
    sections = states, doc_ids.fill_null(0), lengths, words, doc_ids.is_valid()
    payload = _HEADER.pack(
        table.checksum, len(lengths), len(states), len(words), ids_crc32(ids)
    )
    payload += b"".join(
        np.asarray(values).astype(dtype).tobytes()
        for values, dtype in zip(sections, _SECTION_TYPES)
    )
    return _FRAME.pack(_MAGIC, zlib.crc32(payload)) + payload


def unpack_block(table: FrequencyTable, block: bytes) -> tuple[pa.Array, pa.ListArray]:
    """Deserialize a block into document ids and token id lists, verifying all checksums."""
    payload = block[_FRAME.size :]
    if block[: _FRAME.size] != _FRAME.pack(_MAGIC, zlib.crc32(payload)):
        raise CorruptTokenFile("A block fails its checksum.")
    table_checksum, num_docs, num_lanes, num_words, ids_checksum = _HEADER.unpack_from(
        payload
    )
    if table_checksum != table.checksum:
        raise CorruptTokenFile("A block was coded with another frequency table.")

    sections, offset = [], _HEADER.size
    for dtype, count in zip(
        _SECTION_TYPES, (num_lanes, num_docs, num_docs, num_words, num_docs)
    ):
        sections.append(np.frombuffer(payload, dtype, count, offset).copy())
        offset += sections[-1].nbytes
    states, doc_ids, lengths, words, has_id = sections

    ids = table.decode(states, words, int(lengths.sum()))
    if ids_crc32(ids) != ids_checksum:
        raise CorruptTokenFile("The decoded ids fail their checksum.")
    return pa.array(doc_ids, mask=~has_id), to_list_array(
        ids, lengths_to_offsets(lengths)
    )
