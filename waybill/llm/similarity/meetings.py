"""Bucketing strategies for the similarity join, which bound task size without missing any matches.

Both strategies return ``meeting, node, is_host`` rows, where ``meeting`` is the bucket id. Within a bucket, every set
probes an index of the build-side (``is_host``) sets. A set's cost (the ``volume`` column) is its memory footprint, and
each side of a bucket has a total cost of about ``max_cost``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import checkpoint_step, group_totals

# Fixed cost per set, measured in tokens. Bounds the number of very small sets in a task.
_SET_OVERHEAD = 64
# A component that reaches this fraction of a bucket's cost gets dedicated cells, which need not be joined together.
_SETTLED_SHARE = 1 / 16


def set_cost() -> Column:
    """Return a set's cost as ``volume``: the number of ``tokens`` plus a fixed overhead."""
    return (F.size("tokens") + _SET_OVERHEAD).alias("volume")


def minhash(seed: int = 0) -> Column:
    """Return a MinHash of ``tokens`` as ``family``. Similar sets tend to share it. Used only to co-locate sets."""
    return F.array_min(
        F.transform("tokens", lambda token: F.xxhash64(token, F.lit(seed)))
    ).alias("family")


def build_minhash_buckets(sets: DataFrame, max_cost: int) -> DataFrame:
    """Build MinHash buckets that connect most of a near-duplicate cluster at a cost linear in its size.

    Large MinHash groups are split into partitions, and the most central set is replicated to each one. Every set
    belongs to two MinHash groups, which connects the groups within a cluster.
    """
    members = sets.select(
        "node",
        "centrality",
        set_cost(),
        F.explode(F.array(minhash(0), minhash(1))).alias("family"),
    )
    centre = F.max(F.struct("centrality", "node"))["node"]
    groups = group_totals(
        members,
        "family",
        _part_count(max_cost),
        centre.alias("leader"),
        F.count("*").alias("members"),
    )
    groups = groups.filter(F.col("members") > 1)
    build_side = members.join(groups, "family").select(
        "family", _part_id("node"), "node", F.lit(True).alias("is_host")
    )
    probe_side = groups.filter(F.col("parts") > 1).select(
        "family", _explode_part_ids(), "leader", F.lit(False)
    )
    return build_side.union(probe_side).select(
        F.xxhash64("family", "part").alias("meeting"), "node", "is_host"
    )


def with_cells(sets: DataFrame, max_cost: int) -> DataFrame:
    """Assign each set to a cell, a size-bounded group of similar sets that is bucketed as a unit.

    Returns ``node, label, label_volume, volume, cell``.
    """
    members = sets.select("node", "label", set_cost(), minhash())
    with_costs = members.join(
        group_totals(members, "label", F.sum("volume").alias("label_volume")), "label"
    )
    large_label = F.when(
        F.col("label_volume") >= max_cost * _SETTLED_SHARE, F.col("label")
    )
    cells = _split_groups(
        with_costs.withColumn("group", F.xxhash64("family", large_label)),
        "group",
        "node",
        max_cost,
    )
    return cells.select(
        "node",
        "label",
        "label_volume",
        "volume",
        F.xxhash64("group", "part").alias("cell"),
    )


def build_prefix_buckets(
    sets: DataFrame, cells: DataFrame, threshold: Fraction, max_cost: int
) -> DataFrame:
    """Build buckets that co-locate every matching pair of sets with different labels, using prefix filtering.

    Matching sets share a prefix token, so cells that share one become candidate pairs. In each token's posting list,
    cells of the costliest component are indexed but do not probe, so a large, already connected group yields no pairs.
    """
    entries = checkpoint_step(
        _build_cell_prefix_index(
            sets.select("node", "size", "tokens").join(cells, "node"), threshold
        )
    )
    top_labels = group_totals(
        entries,
        "token",
        F.max(F.struct("label_volume", "label"))["label"].alias("heaviest"),
    )
    probes = entries.join(top_labels, "token").filter(
        F.coalesce(F.col("label") != F.col("heaviest"), F.lit(True))
    )
    is_candidate = (
        F.coalesce(F.col("a.label") != F.col("b.label"), F.lit(True))
        & (F.col("a.largest_partner") >= F.col("b.smallest_size"))
        & (F.col("b.largest_partner") >= F.col("a.smallest_size"))
    )
    pairs = (
        checkpoint_step(probes)
        .alias("a")
        .join(entries.alias("b"), "token")
        .filter(is_candidate)
    )
    pairs = pairs.select(
        F.least("a.cell", "b.cell").alias("one"),
        F.greatest("a.cell", "b.cell").alias("other"),
    )
    return (
        _assign_cells_to_buckets(pairs.distinct(), cells, max_cost)
        .join(cells, "cell")
        .select("meeting", "node", "is_host")
    )


def _build_cell_prefix_index(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix token and cell. ``label`` is null unless all of the row's sets share the same one."""
    numerator, denominator = threshold.as_integer_ratio()
    size, length = F.col("size"), F.size("tokens")
    prefix = F.slice(
        "tokens", 1, (length - F.ceil(size * numerator / denominator) + 1).cast("int")
    )
    entries = members.select(
        "cell",
        "label",
        "label_volume",
        size,
        length.alias("length"),
        F.posexplode(prefix),
    )
    remaining = (F.col("length") - F.col("pos")).cast("long")
    return entries.groupBy(F.col("col").alias("token"), "cell").agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"),
        F.max("label_volume").alias("label_volume"),
        F.min(size).alias("smallest_size"),
        F.max(F.floor(remaining * (numerator + denominator) / numerator) - size).alias(
            "largest_partner"
        ),
    )


def _assign_cells_to_buckets(
    pairs: DataFrame, cells: DataFrame, max_cost: int
) -> DataFrame:
    """Assign cell pairs to buckets and return ``meeting, cell, is_host``.

    The larger cell of each pair is the build side. Its probe cells may be split across several buckets.
    """
    cell_costs = group_totals(cells, "cell", F.sum("volume").alias("volume"))
    for side in ("one", "other"):
        side_costs = cell_costs.select(
            F.col("cell").alias(side), F.struct("volume", "cell").alias(f"{side}_sized")
        )
        pairs = pairs.join(side_costs, side)
    build = F.greatest("one_sized", "other_sized")
    probe = F.least("one_sized", "other_sized")
    probes = pairs.select(
        build["cell"].alias("host"),
        probe["cell"].alias("guest"),
        probe["volume"].alias("volume"),
    )
    members = _split_groups(probes, "host", "guest", max_cost).withColumn(
        "cell", F.explode(F.array("host", "guest"))
    )
    is_build = F.col("cell") == F.col("host")
    return members.select(
        F.xxhash64("host", "part").alias("meeting"), "cell", is_build.alias("is_host")
    ).distinct()


def _split_groups(
    df: DataFrame, group_col: str, member_col: str, max_cost: int
) -> DataFrame:
    """Add a ``part`` column that hash-partitions each group, keeping each partition's cost within about ``max_cost``."""
    return df.join(
        group_totals(df, group_col, _part_count(max_cost)), group_col
    ).select("*", _part_id(member_col))


def _part_count(max_cost: int) -> Column:
    return F.ceil(F.sum("volume") / max_cost).alias("parts")


def _part_id(member_col: str) -> Column:
    return F.pmod(F.xxhash64(member_col), "parts").alias("part")


def _explode_part_ids() -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias(
        "part"
    )
