"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingle sets."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import flatten_list_array
from waybill.llm.corpus import (
    KEY,
    document_key,
    checkpoint_step,
    group_totals,
    unused_column_name,
    semi_join_keys,
    anti_join_keys,
)
from waybill.llm.similarity.components import component_roots
from waybill.llm.similarity.meetings import (
    minhash,
    build_minhash_buckets,
    build_prefix_buckets,
    set_cost,
    with_cells,
)
from waybill.llm.similarity.shingles import (
    shingle_documents,
    assign_node_ids,
    sort_tokens_by_frequency,
)
from waybill.llm.similarity.skipping import TokenSets, find_links


class JaccardJoin:
    """Exact self-join that links all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A document's set holds the 64-bit hashes of its distinct ``width``-word shingles, after ASCII lowercasing. A shorter
    text forms one shingle. Null or blank texts have no shingles and never match, even with their own duplicates. The
    threshold is inclusive. Rows are compared by text only, so ids may be null or duplicated.

    The sets are computed and checkpointed on construction. Each task holds about ``task_tokens`` shingles per join
    side, unless a single document exceeds that.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        task_tokens: int = 1 << 17,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._limit = task_tokens
        self._documents = shingle_documents(docs, width, self._threshold)
        self._numbered = assign_node_ids(self._documents)
        self._sets = sort_tokens_by_frequency(
            self._numbered, self._threshold
        ).withColumn("label", F.col("node"))

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

        The minimum includes the row's own id and ignores nulls, so it is null only if all the component's ids are.
        Also returns ``component_size`` in rows, the ``KEY`` columns, and ``is_first``, which flags the component's
        minimum key.
        """
        with_roots = self._numbered.join(self._roots(), "node", "left")
        roots = with_roots.select("set_id", F.coalesce("root", "node").alias("root"))
        members = checkpoint_step(
            self._documents.drop("shingles").join(roots, "set_id")
        )
        component_stats = group_totals(
            members,
            "root",
            F.min("doc_id").alias("component_id"),
            F.count("*").alias("component_size"),
            F.min(F.struct(*KEY)).alias("first"),
        )
        grouped = members.join(component_stats, "root").withColumn(
            "is_first", F.struct(*KEY) == F.col("first")
        )
        singletons = self._documents.filter(F.col("set_id").isNull()).withColumns(
            {
                "component_id": F.col("doc_id"),
                "component_size": F.lit(1),
                "is_first": F.lit(True),
            }
        )
        columns = (
            "doc_id",
            "n_shingles",
            "component_id",
            "component_size",
            *KEY,
            "is_first",
        )
        return grouped.select(*columns).union(singletons.select(*columns))

    def copies(self) -> DataFrame:
        """Return ``doc_id, representative_id``, mapping each duplicate to the minimum id with the same shingle set."""
        members = self._documents.join(self._representatives(), "set_id").select(
            "doc_id", "representative_id"
        )
        return members.filter(~F.col("doc_id").eqNullSafe(F.col("representative_id")))

    def links(self) -> DataFrame:
        """Return ``doc_id, other_id, similarity`` for every matching pair of distinct sets, using their minimum ids.

        Together with :meth:`copies`, this is the full join result. Unlike :meth:`components`, its size is quadratic in
        the number of distinct texts in a group.
        """
        cells = checkpoint_step(with_cells(self._sets, self._limit))
        edges = self._hold(
            build_prefix_buckets(self._sets, cells, self._threshold, self._limit),
            self._sets,
            spanning=False,
        )
        endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        id_lookup = self._numbered.join(self._representatives(), "set_id").select(
            "node", "representative_id"
        )
        pairs = edges.select(*endpoints, "similarity").distinct()
        pairs = pairs.join(id_lookup.toDF("node", "a"), "node").join(
            id_lookup.toDF("other", "b"), "other"
        )
        ids = F.array_sort(F.array("a", "b"))
        return pairs.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
        )

    def _representatives(self) -> DataFrame:
        return group_totals(
            self._documents, "set_id", F.min("doc_id").alias("representative_id")
        )

    def _roots(self) -> DataFrame:
        """Compute component roots. A MinHash pass runs first so the exact search can skip already connected sets."""
        minhash_roots = component_roots(
            self._hold(
                build_minhash_buckets(self._sets, self._limit),
                self._sets,
                spanning=True,
            )
        )
        labelled = self._sets.join(minhash_roots, "node", "left").withColumn(
            "label", F.coalesce("root", "node")
        )
        cells = checkpoint_step(with_cells(labelled, self._limit))
        buckets = build_prefix_buckets(self._sets, cells, self._threshold, self._limit)
        remaining_edges = self._hold(
            buckets, self._sets.drop("label").join(cells, "node"), spanning=True
        )
        return component_roots(
            remaining_edges.select("node", "other").union(minhash_roots)
        )

    def _hold(self, buckets: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        """Join within buckets and return ``node, other, similarity``. Small buckets share a task and its index."""
        threshold = self._threshold

        def join_partition(table: pa.Table) -> pa.Table:
            return _join_bucket(table, threshold, spanning)

        buckets = checkpoint_step(buckets)
        total_cost = (
            buckets.join(self._sets.select("node", set_cost()), "node")
            .agg(F.sum("volume"))
            .first()[0]
        )
        partition_id = F.pmod(
            "meeting", F.lit(math.ceil((total_cost or 1) / self._limit))
        ).alias("room")
        members = buckets.groupBy(partition_id, "node").agg(
            F.max("is_host").alias("is_host")
        )
        partitions = members.join(
            sets.select("node", "label", "size", "tokens", minhash()), "node"
        ).groupBy("room")
        return partitions.applyInArrow(
            join_partition, "node long, other long, similarity double"
        )


def drop_near_duplicates(docs: DataFrame, **join_options: float) -> DataFrame:
    """Keep the row with the smallest id in each :class:`JaccardJoin` component, unchanged.

    Null ids sort last, ties between texts with the same id are broken deterministically, and identical rows are
    deduplicated.
    """
    grouped = (
        JaccardJoin(docs, **join_options)
        .components()
        .filter(F.col("component_size") > 1)
    )
    dup_keys = checkpoint_step(
        grouped.groupBy(*KEY, "is_first")
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
    )
    key_col = unused_column_name(docs)
    canonical_copies = semi_join_keys(docs, dup_keys.filter("is_first")).withColumn(
        key_col, F.struct(*document_key())
    )
    deduplicated = canonical_copies.dropDuplicates([key_col]).drop(key_col)
    return anti_join_keys(docs, dup_keys.hint("shuffle_hash")).union(deduplicated)


def _join_bucket(table: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    # Sort similar sets together so each probe can reuse the results of earlier probes.
    table = table.sort_by(
        [("family", "ascending"), ("size", "ascending"), ("node", "ascending")]
    )
    sets = TokenSets(
        *flatten_list_array(table["tokens"]), table["size"].to_numpy(), threshold
    )
    nodes = table["node"].to_numpy()
    edges = [(nodes[:0], nodes[:0], np.empty(0))]
    for probe, matches, similarities in find_links(
        sets, table["is_host"].to_numpy(), table["label"].to_numpy(), spanning
    ):
        edges.append(
            (np.full(len(matches), nodes[probe]), nodes[matches], similarities)
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*edges)],
        names=["node", "other", "similarity"],
    )
