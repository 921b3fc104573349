"""Deduplicate runs of lines across a corpus using sliding windows, keeping the first occurrence."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import (
    KEY,
    join_results,
    keyed_texts,
    text_or_empty,
    unused_column_name,
    with_struct_fields,
)

_WHITESPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive lines that already occurred earlier in the corpus.

    Adds ``n_lines`` and ``n_removed``, both excluding blank lines. Lines are trimmed and compared by 128-bit hashes.
    Windows skip blank lines, but blank lines inside a duplicate window are removed with it. The first occurrence is
    determined by id, then line number, and may be in the same document. Null ids sort last, and different texts with
    the same id are ordered deterministically. Rows with the same id and text are treated as one document and get the
    same result. A text with fewer lines than a window is unchanged, and a null text stays null.

    Only the first occurrence of each distinct window is recorded; all other windows in a document are duplicates. This
    lets common windows be partially aggregated before the shuffle, so their occurrences never skew a single task.
    """
    first_occurrences_col = unused_column_name(docs)
    joined = join_results(
        docs, _find_first_occurrences(keyed_texts(docs), window), first_occurrences_col
    )
    first_starts = F.coalesce(
        F.col(first_occurrences_col)["starts"], F.array().cast("array<int>")
    )
    result = _let(
        F.split(text_or_empty(), "\n"),
        lambda lines: _remove_lines(lines, first_starts, window),
    )
    return with_struct_fields(joined, result).drop(first_occurrences_col)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def _index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))


def _find_first_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``starts`` of the windows that first occur in each document, as indices into its non-blank lines."""
    lines = F.array_remove(F.transform(F.split("text", "\n"), _trim_line), "")
    windows = texts.select(*KEY, lines.alias("lines")).withColumn(
        "start", F.explode(_index_range(F.size("lines") - window + 1))
    )
    content = F.slice("lines", F.col("start") + 1, window)
    return (
        windows.groupBy(F.xxhash64(content), F.xxhash64(F.lit(1), content))
        .agg(F.min(F.struct(*KEY, "start")).alias("first"))
        .select("first.*")
        .groupBy(*KEY)
        .agg(F.collect_list("start").alias("starts"))
    )


def _remove_lines(lines: Column, first_starts: Column, window: int) -> Column:
    """Build a struct of a document's deduplicated text and line counts. Each step is linear in the number of lines."""
    line_indices = _index_range(F.size(lines))

    def remove_duplicates(nonblank_indices: Column) -> Column:
        duplicate_starts = F.array_except(
            _index_range(F.size(nonblank_indices) - window + 1), first_starts
        )
        removed_indices = F.flatten(
            F.transform(
                duplicate_starts,
                lambda start: F.sequence(
                    nonblank_indices[start], nonblank_indices[start + window - 1]
                ),
            )
        )
        remaining_lines = F.transform(
            F.array_except(line_indices, removed_indices), lambda index: lines[index]
        )
        return F.struct(
            F.when(
                F.col("text").isNotNull(), F.array_join(remaining_lines, "\n")
            ).alias("text"),
            F.size(nonblank_indices).cast("long").alias("n_lines"),
            F.size(F.array_intersect(nonblank_indices, removed_indices))
            .cast("long")
            .alias("n_removed"),
        )

    return _let(
        F.filter(line_indices, lambda index: _trim_line(lines[index]) != ""),
        remove_duplicates,
    )
