"""Redact PII from a corpus in a single pass, without a shuffle."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from waybill.llm.arrays import to_strings
from waybill.llm.corpus import text_or_empty, with_struct_fields
from waybill.llm.pii.candidates import matching_rows
from waybill.llm.pii.detector import Detector, default_detector
from waybill.llm.pii.spans import BASE_TRIGGER, KINDS, Span, find_base_spans
from waybill.llm.tasks import map_column

_RESULT_SCHEMA = "spans array<struct<kind: string, start: long, end: long, probability: double>>, redacted string"


def redact_personal_data(
    docs: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """Add ``spans``, sorted by ``KINDS`` order and then start, and ``redacted``, the text with spans replaced by tags.

    Well-formed email and IP addresses, card numbers and international phone numbers are always redacted and have a null
    ``probability``. The remaining spans come from the detector. Offsets are in code points and end-exclusive. Each row
    is processed independently on its full text, so ids and duplicates have no effect. A null or empty text has no spans
    and is returned unchanged.
    """
    detector, result_type = detector or default_detector(), to_arrow_type(
        StructType.fromDDL(_RESULT_SCHEMA)
    )

    def redact_texts(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, detector)
        results = [{"spans": []}] * len(texts)
        for row, text in zip(
            spans_by_row, to_strings(texts.take(pa.array(spans_by_row, pa.int64())))
        ):
            sorted_spans = sorted(
                spans_by_row[row],
                key=lambda span: (KINDS.index(span.kind), span.start, span.end),
            )
            spans = [
                {**span._asdict(), "probability": spans_by_row[row][span]}
                for span in sorted_spans
            ]
            results[row] = {
                "spans": spans,
                "redacted": _redact_spans(text, sorted_spans),
            }
        return pa.array(results, result_type)

    redacted = with_struct_fields(
        docs,
        map_column(docs.sparkSession, redact_texts, text_or_empty(), _RESULT_SCHEMA),
    )
    # The Python worker returns only modified texts, so fall back to the original for the rest.
    return redacted.withColumn("redacted", F.coalesce("redacted", "text"))


def _find_spans(
    texts: pa.Array, detector: Detector
) -> dict[int, dict[Span, float | None]]:
    """Return the spans of each row with PII. Detector spans are added longest first and skipped if fully covered."""
    spans_by_row = defaultdict(dict)
    coverage_by_row = defaultdict(bytearray)
    candidate_texts = matching_rows(texts, BASE_TRIGGER)
    rule_matches = [
        (row, span, None)
        for row, text in candidate_texts.items()
        for span in find_base_spans(text)
    ]
    detector_matches = sorted(
        detector.select(texts),
        key=lambda match: (match[1].start - match[1].end, -match[2]),
    )
    for row, span, probability in rule_matches + detector_matches:
        coverage = coverage_by_row[row]
        coverage += bytes(max(span.end - len(coverage), 0))
        if probability is None or 0 in coverage[span.start : span.end]:
            spans_by_row[row][span] = probability
            coverage[span.start : span.end] = b"\x01" * (span.end - span.start)
    return spans_by_row


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span in ``text`` with a tag. Overlapping spans are merged and use the first span's tag."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
