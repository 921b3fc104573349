"""Join corpus windows to benchmark windows while avoiding a join explosion on common phrases.

"Which of the following statements is true of the" may start thousands of items and occur in millions of documents. An
item's most common windows are flagged ``is_stock`` as long as they cover too few of its words to count as a leak. They
are joined only to documents that also match one of the item's other windows, so no leak is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import (
    KEY,
    checkpoint_step,
    group_totals,
    keyed_texts,
    text_or_empty,
)
from waybill.llm.dedup.templates import (
    NAME,
    NUMBER,
    PLACEHOLDERS,
    UNIT,
    fold_case,
    is_question_word,
    to_template,
    extract_words,
)
from waybill.operators.bloom import split_by_bloom_filter
from waybill.operators.sizing import is_small

_MAX_FREQUENCY = 2**63 - 1


def item_hash() -> Column:
    """Hash a benchmark row's text, so rows with identical text are searched for once regardless of their ids."""
    return F.xxhash64(text_or_empty()).alias("item_hash")


def slot_value(kind: Column, offset: Column) -> Column:
    """Return a slot's value from the window's ``words``, stripping the plural suffix from units."""
    word = F.get("words", offset)
    return F.when(kind == UNIT, F.rtrim(word, F.lit("S"))).otherwise(word)


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, required_words: Column
) -> DataFrame:
    """Return all matching windows for document-item pairs whose matches could cover ``required_words`` item words.

    Each row has the document's ``KEY``, ``length``, ``is_template``, ``start`` and ``words``, and the item's
    ``item_hash``, ``item_length``, ``item_start``, ``slots`` and ``literals``. The corpus is scanned once.
    """
    item_windows = checkpoint_step(
        _flag_common_windows(
            checkpoint_step(_build_item_windows(benchmark, window)),
            window,
            required_words,
        )
    )
    common_windows = item_windows.filter("is_stock")
    rare_windows = item_windows.filter(~F.col("is_stock"))
    # Deduplicate common windows by fingerprint and look them up without their item columns.
    lookup = rare_windows.unionByName(
        common_windows.select("fingerprint", "is_stock").distinct(),
        allowMissingColumns=True,
    )
    doc_windows = _build_windows(
        keyed_texts(docs), window, _window_sizes(item_windows, window)
    ).drop("tokens")
    if is_small(item_windows):
        matches = checkpoint_step(doc_windows.join(F.broadcast(lookup), "fingerprint"))
    else:
        matches = checkpoint_step(
            split_by_bloom_filter(doc_windows, item_windows, ["fingerprint"])[0].join(
                lookup, "fingerprint"
            )
        )

    rare_matches = matches.filter(~F.col("is_stock"))
    common_matches = matches.filter("is_stock").select(*doc_windows.columns).distinct()
    candidate_pairs = rare_matches.select(*KEY, "item_hash").distinct()
    return rare_matches.unionByName(
        candidate_pairs.join(common_windows, "item_hash").join(
            common_matches, [*KEY, "fingerprint"]
        )
    )


def _window_sizes(item_windows: DataFrame, window: int) -> Column:
    """Return the window sizes used to hash documents: the distinct item lengths, capped at ``window``."""
    sizes = sorted(
        size
        for (size,) in item_windows.select(F.least("item_length", F.lit(window)))
        .distinct()
        .collect()
    )
    return (
        F.explode(F.lit(sizes)) if len(sizes) > 1 else F.lit(max(sizes, default=window))
    )


def _build_windows(texts: DataFrame, window: int, sizes: Column) -> DataFrame:
    """Explode ``text`` into one row per representation, size and ``start``, with the window's ``tokens`` and ``words``.

    A short window is hashed with its leading question word intact. Otherwise "Who is the author of Emma?" would match
    every sentence that names an author.
    """
    key_cols = [name for name in texts.columns if name != "text"]
    representations = (
        texts.select(*key_cols, extract_words(F.col("text")).alias("written"))
        .withColumn("folded", fold_case(F.col("written")))
        .select(
            *key_cols,
            "folded",
            to_template(F.col("written"), F.col("folded")).alias("template"),
        )
        .select(
            *key_cols,
            "folded",
            F.explode(F.create_map(F.lit(False), "folded", F.lit(True), "template")),
        )
        .withColumnsRenamed({"key": "is_template", "value": "reading"})
        .withColumn("size", sizes)
    )
    length = F.size("folded")
    size = F.col("size")
    start = F.col("start")
    starts = F.when(size.between(1, length), F.sequence(F.lit(0), length - size))
    first_word = F.get("folded", start)
    first_token = F.when(
        (size < window) & is_question_word(first_word), first_word
    ).otherwise(F.get("reading", start))
    remaining_tokens = (
        F.when(size > offset, F.get("reading", start + offset))
        for offset in range(1, window)
    )
    return representations.withColumn("start", F.explode(starts)).select(
        *key_cols,
        "is_template",
        "start",
        length.alias("length"),
        F.xxhash64("is_template", first_token, *remaining_tokens).alias("fingerprint"),
        F.slice("reading", start + 1, size).alias("tokens"),
        F.slice("folded", start + 1, size).alias("words"),
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build the windows of each distinct benchmark text, with their ``slots``.

    ``literals`` holds the positions of the window's non-placeholder words within the item.
    """
    items = benchmark.select(item_hash(), text_or_empty().alias("text")).distinct()
    literals = F.transform(
        "tokens",
        lambda token, offset: F.when(
            ~token.isin(*PLACEHOLDERS), F.col("start") + offset
        ),
    )

    def build_slot(kind: Column, offset: Column) -> Column:
        slot = F.struct(
            kind.alias("kind"),
            offset.alias("offset"),
            slot_value(kind, offset).alias("theirs"),
        )
        return F.when(kind.isin(NUMBER, NAME, UNIT), slot)

    return (
        _build_windows(items, window, F.least(F.size("folded"), F.lit(window)))
        .withColumn("literals", F.array_compact(literals))
        # A placeholder-only window can only count together with other windows of the same item.
        .filter((F.size("literals") > 0) | (F.col("length") > window))
        .withColumn("slots", F.array_compact(F.transform("tokens", build_slot)))
        .select("fingerprint", "item_hash", "length", "start", "slots", "literals")
        .withColumnsRenamed({"length": "item_length", "start": "item_start"})
    )


def _flag_common_windows(
    item_windows: DataFrame, window: int, required_words: Column
) -> DataFrame:
    """Flag common windows with ``is_stock``, ensuring that every leak includes at least one unflagged window.

    A word's frequency is that of the most frequent window covering it. The cutoff is the item's ``required_words``-th
    highest word frequency, so windows above it cover too few words for a leak. A placeholder-only window matches any
    list of names or numbers, so it gets the maximum frequency. It is always flagged, since a leak needs a literal word.
    """
    is_placeholder_only = F.size("literals") == 0
    with_counts = item_windows.join(
        group_totals(item_windows, "fingerprint", F.count("*").alias("uses")),
        "fingerprint",
    )
    covered_positions = F.sequence(
        "item_start", F.least(F.col("item_start") + window, F.col("item_length")) - 1
    )
    cutoffs = (
        with_counts.withColumn("word", F.explode(covered_positions))
        .groupBy("item_hash", "item_length", "word")
        .agg(
            F.max(
                F.when(is_placeholder_only, _MAX_FREQUENCY).otherwise(F.col("uses"))
            ).alias("uses")
        )
        .groupBy("item_hash", "item_length")
        .agg(
            F.get(
                F.sort_array(F.collect_list("uses"), asc=False), required_words - 1
            ).alias("bar")
        )
    )
    is_common = is_placeholder_only | (F.col("uses") > F.col("bar"))
    return with_counts.join(cutoffs, ["item_hash", "item_length"]).select(
        *item_windows.columns, is_common.alias("is_stock")
    )
