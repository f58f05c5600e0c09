"""An exact set similarity join that avoids comparing every pair of sets that share an item.

It uses prefix, length and position filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection", 2008). Items are ordered by ascending frequency. The overlap
of two sets is bounded by the length of either suffix starting at their first shared item, so an
item late in a set's order can only generate candidate pairs with small sets, if any. Very
frequent items sort last in every set, so they only pair sets that consist mostly of such items.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_join
from shelfrank.operators.numbering import number_within
from shelfrank.operators.sizing import spread
from shelfrank.sources.workspace import materialize

# Owners that share an item or an identical set are joined in blocks of about this size, one task per block.
BLOCK_SIZE = 1000
# Maximum blocks per group. Beyond this limit the block size grows, so no owner is dropped.
MAX_BLOCKS = 256


def find_similar_sets(
    members: DataFrame, owner_col: str, item_col: str, threshold: Fraction
) -> DataFrame:
    """Return all pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``members`` has one row per owner and item. The result has ``owner_a`` < ``owner_b``,
    ``shared`` and ``jaccard``. Sets are never collected into arrays, so they can be of any size.
    Identical sets are deduplicated before comparison, and matches are then expanded to the duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    members = materialize(
        members.select(F.col(owner_col).alias("owner"), F.col(item_col).alias("item")),
        "members",
    )
    owners = materialize(group_identical_sets(members), "owners")
    canonical_owners = owners.filter(F.col("owner") == F.col("original"))
    shared_df = materialize(
        shared_items(skew_join(members, canonical_owners, ["owner"], "left_semi")),
        "shared-items",
    )

    self_matches = canonical_owners.filter(F.col("copies") > 1).select(
        "owner", "original", "size", F.lit(1.0)
    )
    return _expand_to_duplicate_sets(
        _verify_candidate_pairs(shared_df, threshold).union(self_matches), owners
    )


def group_identical_sets(members: DataFrame) -> DataFrame:
    """Return each ``owner`` with its set's ``size``, number of ``copies`` and canonical (lowest) owner, ``original``.

    Sets are identified by their size and an order-independent 128-bit hash of their items.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)]
    sets = members.groupBy("owner").agg(
        F.count("*").alias("size"), F.array(*hashes).alias("fingerprint")
    )
    groups = sets.groupBy("size", "fingerprint").agg(
        F.min("owner").alias("original"), F.count("*").alias("copies")
    )
    return skew_join(sets, groups, ["size", "fingerprint"]).drop("fingerprint")


def shared_items(members: DataFrame) -> DataFrame:
    """Keep rows whose item has multiple owners, adding the owner count (``holders``) and the full set ``size``."""
    set_sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    item_frequencies = (
        members.groupBy("item")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return skew_join(
        skew_join(members, item_frequencies, ["item"]), set_sizes, ["owner"]
    )


def candidate_pairs(shared_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct (``small``, ``large``) set pairs that pass the prefix, length and position filters."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    ordered_items = number_within(
        shared_df, ["owner"], [F.desc("holders"), "item"], "items_left"
    )
    # A match requires an overlap of at least threshold / (1 + threshold) times the combined set size.
    max_size_sum = F.call_function(
        "div",
        F.col("items_left").cast("long") * (numerator + denominator),
        F.lit(numerator),
    )
    postings = ordered_items.withColumn("reach", max_size_sum - F.col("size"))
    small_sets = (
        postings.filter(F.col("reach") >= F.col("size"))
        .withColumn(
            "band", F.explode(F.sequence(_size_band("size"), _size_band("reach")))
        )
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), _block_count("holders") - 1))
        )
        .select(
            "item",
            "band",
            "block",
            F.struct("size", "owner").alias("small"),
            F.col("reach").alias("small_reach"),
        )
    )
    large_sets = postings.filter(
        F.col("reach") * denominator >= F.col("size") * numerator
    ).select(
        "item",
        _size_band("size").alias("band"),
        _block_id("holders"),
        F.struct("size", "owner").alias("large"),
        F.col("reach").alias("large_reach"),
    )
    sizes_compatible = (F.col("large.size") <= F.col("small_reach")) & (
        F.col("small.size") <= F.col("large_reach")
    )
    joined_df = _join_blocks(small_sets, large_sets, ["item", "band", "block"])
    pairs = joined_df.filter((F.col("small") < F.col("large")) & sizes_compatible)
    size_sum = F.col("small.size") + F.col("large.size")
    return (
        pairs.select("small.owner", "large.owner", size_sum)
        .toDF("small", "large", "both_sizes")
        .distinct()
    )


def _verify_candidate_pairs(shared_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs that meet ``threshold``, computing exact overlaps with a semi join on items."""
    small_set_items = shared_df.select(F.col("owner").alias("small"), "item")
    large_set_items = shared_df.select(F.col("owner").alias("large"), "item")
    candidate_items = skew_join(
        candidate_pairs(shared_df, threshold), small_set_items, ["small"]
    )
    overlaps = (
        skew_join(candidate_items, large_set_items, ["large", "item"], "left_semi")
        .groupBy("small", "large", "both_sizes")
        .agg(F.count("*").alias("shared"))
    )
    union_size = F.col("both_sizes") - F.col("shared")
    matches = overlaps.filter(
        F.col("shared") * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select(
        "small", "large", "shared", (F.col("shared") / union_size).alias("jaccard")
    )


def _expand_to_duplicate_sets(matches: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand matches between canonical owners into result rows for all owners of the same sets."""
    left_owners = owners.select(
        F.col("original").alias("small"), F.col("owner").alias("first")
    )
    right_owners = owners.select(
        F.col("original").alias("large"),
        _block_id("copies"),
        F.col("owner").alias("second"),
    )
    blocked_matches = skew_join(
        matches, right_owners.select("large", "block").distinct(), ["large"]
    )
    pairs = _join_blocks(
        skew_join(blocked_matches, left_owners, ["small"]),
        right_owners,
        ["large", "block"],
    )
    return pairs.filter(
        (F.col("small") != F.col("large")) | (F.col("first") < F.col("second"))
    ).select(
        F.least("first", "second").alias("owner_a"),
        F.greatest("first", "second").alias("owner_b"),
        "shared",
        "jaccard",
    )


def _join_blocks(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Sort-merge join across all shuffle partitions, even if one side is small, because fan-out can be high."""
    return spread(left, *key).join(spread(right, *key).hint("merge"), key)


def _block_count(group_size_col: str) -> Column:
    return F.least(F.ceil(F.col(group_size_col) / BLOCK_SIZE), F.lit(MAX_BLOCKS))


def _block_id(group_size_col: str) -> Column:
    return F.pmod(F.xxhash64("owner"), _block_count(group_size_col)).alias("block")


def _size_band(size_col: str) -> Column:
    """Bucket sizes by powers of two so that the length filter can be part of the join key."""
    return F.length(F.bin(size_col))
