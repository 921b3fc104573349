"""Detect benchmark items in a corpus, including variants with different numbers, names or units. Uses no Python UDFs.

Each text is represented both verbatim and as a template. Windows of both representations are hashed and joined to the
benchmark's windows. Template windows aligned with an item count only if they fill its slots consistently and are
anchored by enough unchanged words. If so, all of them count, regardless of how many placeholders they contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import (
    KEY,
    join_results,
    checkpoint_step,
    unused_column_name,
    with_struct_fields,
    anti_join_keys,
)
from waybill.llm.dedup.item_windows import item_hash, find_matching_windows, slot_value
from waybill.llm.dedup.templates import NAME

WINDOW, MIN_WORDS = 8, 13

# A single unchanged word, such as "and" in a list of names, cannot distinguish a template match from ordinary text.
_MIN_FULL_TEMPLATE_ANCHORS = 2


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return one row per document ``KEY`` and ``benchmark`` item (``item_id, text``) found in that document.

    A document contains an item if matching windows cover ``min_words`` of the item's words, or all of a shorter item.
    ``matched_words`` is the number of covered words, and ``verbatim`` is true if enough match without substitutions.
    Case, punctuation and whitespace are ignored. An item shorter than a window must match in full, at any position.
    Null and empty texts never match. Duplicate rows count once on either side, and items with a null or shared id
    are distinguished by their text.
    """
    item_ids = benchmark.select("item_id", item_hash()).distinct()
    leaks = _find_leaked_texts(docs, benchmark, window, min_words).join(
        item_ids, "item_hash"
    )
    return leaks.select(*KEY, "item_id", "matched_words", "verbatim")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` from :func:`find_leaks`, and their total ``matched_words``."""
    leaks_by_doc = find_leaks(docs, benchmark, **settings).groupBy(*KEY)
    summary = leaks_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("ids"),
        F.sum("matched_words").alias("words"),
    )
    summary_col = unused_column_name(docs)
    result = F.struct(
        F.col(summary_col).isNotNull().alias("contaminated"),
        F.coalesce(f"{summary_col}.ids", F.array()).alias("item_ids"),
        F.coalesce(f"{summary_col}.words", F.lit(0)).alias("matched_words"),
    )
    return with_struct_fields(join_results(docs, summary, summary_col), result).drop(
        summary_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop the documents matched by :func:`find_leaks` and return the rest unchanged."""
    # Checkpoint the leaked keys so Spark knows their size and shuffles the corpus only when there are many leaks.
    return anti_join_keys(
        docs,
        checkpoint_step(_find_leaked_texts(docs, benchmark, **settings).select(*KEY)),
    )


def _find_leaked_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Find leaks of each distinct benchmark text, identified by its ``item_hash``."""
    required_words = F.least(F.lit(min_words), F.col("item_length"))
    matches = find_matching_windows(docs, benchmark, window, required_words)

    pair_keys = (*KEY, "item_hash", "item_length")
    bindings = F.transform(
        "slots", lambda slot: slot.withField("ours", slot_value(slot.kind, slot.offset))
    )
    unchanged_slots = F.filter(
        "slots", lambda slot: slot.theirs == slot_value(slot.kind, slot.offset)
    )
    anchor_positions = F.concat(
        "literals",
        F.transform(unchanged_slots, lambda slot: F.col("item_start") + slot.offset),
    )
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    alignments = matches.groupBy(*pair_keys, "length", "is_template", shift).agg(
        F.collect_set("item_start").alias("starts"),
        F.flatten(F.collect_set(bindings)).alias("bindings"),
        F.size(F.array_distinct(F.flatten(F.collect_set(anchor_positions)))).alias(
            "anchors"
        ),
        F.bool_or(F.size("literals") > 0).alias("has_literal"),
    )

    def count_covered(starts: Column) -> Column:
        positions = F.flatten(
            F.transform(
                F.collect_set(starts), lambda pos: F.sequence(pos, pos + window - 1)
            )
        )
        return F.least(F.size(F.array_distinct(positions)), F.col("item_length"))

    start = F.col("item_start")
    return (
        alignments.filter(
            _is_consistent(F.col("bindings")) & _is_anchored(window, min_words)
        )
        .withColumn("item_start", F.explode("starts"))
        .groupBy(*pair_keys)
        .agg(
            count_covered(start).alias("matched_words"),
            count_covered(F.when(~F.col("is_template"), start)).alias("same_words"),
        )
        .filter(F.col("matched_words") >= required_words)
        .select(
            *KEY,
            "item_hash",
            "matched_words",
            (F.col("same_words") >= required_words).alias("verbatim"),
        )
    )


def _is_anchored(window: int, min_words: int) -> Column:
    """Check that an alignment has enough unchanged words to rule out an arbitrary list of names and numbers.

    This requires half a window of words anywhere in the alignment, including at least one literal. Fewer are required
    if a long item's full template matches or the document is shorter than a window. Verbatim matches always pass.
    """
    item_length = F.col("item_length")
    is_full_match = (item_length >= min_words) & (
        F.size("starts") > item_length - window
    )
    half_window = F.ceil(F.least("length", F.lit(window)) / 2)
    min_anchors = F.least(
        half_window, F.when(is_full_match, _MIN_FULL_TEMPLATE_ANCHORS)
    )
    return ~F.col("is_template") | (
        F.col("has_literal") & (F.col("anchors") >= min_anchors)
    )


def _is_consistent(bindings: Column) -> Column:
    """Check that each slot value in the item maps to a single replacement and that distinct names stay distinct."""

    def count_distinct(slots: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(
                    slots, lambda slot: F.array(*(slot[field] for field in fields))
                )
            )
        )

    name_slots = F.filter(bindings, lambda slot: slot.kind == NAME)
    has_single_replacement = count_distinct(
        bindings, "kind", "theirs"
    ) == count_distinct(bindings, "kind", "theirs", "ours")
    return has_single_replacement & (
        count_distinct(name_slots, "ours") == count_distinct(name_slots, "theirs")
    )
