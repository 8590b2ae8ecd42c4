"""Top-k set similarity join using Jaccard similarity, without an all-pairs comparison.

Comparing all sets that share an item is quadratic as soon as one item is common. A cheap first pass therefore finds
a few seed matches per set, and the k-th best determines the pruning threshold for all other candidates.

With items ordered from rare to common, the overlap of two sets is at most the shorter of their suffixes starting at
the first shared item (positional filtering). This upper bound depends only on the item, the set sizes and the suffix
lengths, so it can be tested on whole buckets of sets. The second pass expands only the buckets that could exceed a
set's threshold.

The number of candidate pairs still grows faster than the number of sets, so pairs are filtered inside the join,
before they are sorted or stored. To allow this, each set carries a fixed-width bitmask. Common items have a dedicated
bit, so their overlap is exact. Rare items are hashed to shared bits, which gives an upper bound on their overlap, and
are counted exactly only for the pairs that pass this bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    row_number,
    struct,
)
from pyspark.sql.types import IntegerType, StructType

from officine.functions.fingerprints import set_fingerprint
from officine.operators.joins import broadcast_if_small, lookup_join, union_all
from officine.operators.numbering import number_rows
from officine.sources.scratch import materialise
from officine.sources.tables import create_literal_table

# A set's bitmask is split into words, each of which must fit in a non-negative long.
WORD_BITS = 63
WORDS = [f"word{number}" for number in range(24)]
COMMON_WORDS = WORDS[:16]
COMMON_ITEMS = WORD_BITS * len(COMMON_WORDS)
RARE_BITS = WORD_BITS * len(WORDS) - COMMON_ITEMS
# Up to this rank, Spark applies the window group limit before the shuffle, which avoids skew from common items.
MAX_TOP = 999
SETS_PER_CLASS = 8192
MASKS_PER_TASK = 250_000
PAIRS_PER_TASK = 5_000_000

PAIR = ["owner", "other"]
SIZED_PAIR = [*PAIR, "size", "other_size"]


def find_most_similar_sets(
    set_items: DataFrame, top: int, min_size: int = 1, quality: float = 0.95
) -> DataFrame:
    """Return up to `top` matches per set, with columns `owner`, `other`, `place`, `shared` and `similarity`.

    `set_items` must contain distinct, non-null (`owner`, `item`) rows. Sets smaller than `min_size` are excluded.
    Each reported similarity is exact and at least `quality` times the best possible for that set and rank.
    """
    if not 1 <= top <= MAX_TOP or not 0 < quality <= 1:
        raise ValueError(
            f"top must be from 1 to {MAX_TOP}, and quality above 0 and at most 1"
        )
    sets, postings = _index(materialise(set_items, "contents"), min_size, top)
    seed_pairs = materialise(_find_seed_pairs(postings, top), "promising")
    # These estimates can only undercount shared rare items, so their thresholds are safe for pruning.
    estimates = materialise(
        _select_top_matches(_count_shared(seed_pairs, sets), top), "guesses"
    )
    overlaps = materialise(
        _compute_rare_item_overlaps(
            postings, _add_pruning_thresholds(sets, estimates, top, quality)
        ),
        "overlaps",
    )
    seeds = materialise(
        _select_top_matches(
            _merged(estimates, overlaps.join(seed_pairs, PAIR, "left_semi")), top
        ),
        "seeds",
    )

    thresholds = _add_pruning_thresholds(sets, seeds, top, quality)
    rare_pairs = lookup_join(
        overlaps, thresholds.select("owner", "last", "floor", "bar"), ["owner"], "inner"
    ).filter(_beats_last_match())
    common_pairs = _count_shared(
        _find_common_item_candidates(postings, thresholds), sets
    )
    matches = _select_top_matches(_merged(seeds, rare_pairs, common_pairs), top)
    for side in PAIR:
        names = sets.selectExpr(f"owner AS {side}", "name")
        matches = (
            lookup_join(matches, names, [side], "inner")
            .drop(side)
            .withColumnRenamed("name", side)
        )
    return matches.select(*PAIR, "place", "shared", "similarity")


def _index(
    set_items: DataFrame, min_size: int, top: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with their bitmasks, and postings with each item's bit (`slot`) and suffix length (`left`).

    In both, `owner` is a numeric ID with the same sort order as the set's `name`. Among identical sets, only `top` + 1
    are needed as candidates and flagged `offered`. `hidden` counts the items lost to hash collisions in the bitmask.
    """
    item_counts = set_items.groupBy("item").agg(count("*").alias("uses"))
    common_items = item_counts.orderBy(desc("uses"), desc("item")).take(COMMON_ITEMS)
    slots = create_literal_table(
        set_items.sparkSession,
        [(row.item, slot) for slot, row in enumerate(common_items)],
        StructType([set_items.schema["item"]]).add("slot", IntegerType()),
    )
    items_with_slots = (
        lookup_join(set_items, item_counts, ["item"], "inner")
        .join(broadcast_if_small(slots, COMMON_ITEMS), "item", "left")
        .withColumn(
            "slot",
            expr(f"coalesce(slot, {COMMON_ITEMS} + pmod(hash(item), {RARE_BITS}))"),
        )
    )
    numbered_items = number_rows(
        materialise(items_with_slots, "items"), ["owner", "uses", "item"], "position"
    )
    numbered_items = numbered_items.withColumnRenamed("owner", "name")
    word_aggs = [
        expr(
            f"bit_or(IF(slot div {WORD_BITS} = {index}, shiftleft(1L, slot % {WORD_BITS}), 0L)) AS {word}"
        )
        for index, word in enumerate(WORDS)
    ]
    sets = (
        numbered_items.groupBy("name")
        .agg(
            expr("max(position) AS owner"),
            expr("count(*) AS size"),
            set_fingerprint("item").alias("all"),
            *word_aggs,
        )
        .filter(col("size") >= min_size)
        .withColumn("hidden", col("size") - sum(map(bit_count, WORDS)))
    )
    sets = materialise(sets, "masks")
    duplicate_ranks = sets.select(
        "owner",
        row_number().over(Window.partitionBy("all").orderBy("owner")).alias("twin"),
    )
    candidates = duplicate_ranks.filter(col("twin") <= top + 1).selectExpr(
        "owner", "true AS offered"
    )
    sets = materialise(sets.drop("all").join(candidates, "owner", "left"), "sets")
    postings = lookup_join(numbered_items, sets, ["name"], "inner").selectExpr(
        "owner",
        "item",
        "uses",
        "slot",
        "size",
        f"{WORDS[0]} AS commonest",
        "owner - position + 1 AS left",
    )
    return sets, materialise(postings, "postings")


def _find_seed_pairs(postings: DataFrame, top: int) -> DataFrame:
    """Pair each set with the smallest sets that share a blocking key: an item, alone or with the most common items.

    `rare` counts the rare items that a pair was joined on, which is a lower bound on the rare items it shares.
    """
    frequent_mask_sql = (
        f"IF(slot < {WORD_BITS}, commonest & (shiftleft(1L, slot) - 1), commonest)"
    )
    keyed = postings.withColumn(
        "companions", expr(f"explode(array(-1L, {frequent_mask_sql}))")
    )
    size_window = Window.partitionBy("item", "companions").orderBy(
        "size", desc("left"), "owner"
    )
    candidates = (
        keyed.withColumn("rank", row_number().over(size_window))
        .filter(col("rank") <= top + 1)
        .selectExpr("item", "companions", "owner AS other")
    )
    # Force a sort-merge join: the optimiser's size estimates ignore the explode above and could trigger a broadcast.
    pairs = lookup_join(
        keyed, candidates.hint("merge"), ["item", "companions"], "inner"
    ).filter("owner != other")
    rare_count = expr(f"count_if(slot >= {COMMON_ITEMS} AND companions = -1) AS rare")
    return pairs.repartition(*PAIR).groupBy(*PAIR).agg(rare_count)


def _count_shared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute each pair's overlap as the common items in both bitmasks plus its existing `rare` count."""
    masks = sets.select("owner", "size", *COMMON_WORDS)
    joined = lookup_join(
        lookup_join(pairs, masks, ["owner"], "inner"),
        _rename_as_other(masks),
        ["other"],
        "inner",
    )
    return joined.select(
        *SIZED_PAIR,
        (col("rare") + _count_shared_bits(COMMON_WORDS)).cast("long").alias("shared"),
    )


def _add_pruning_thresholds(
    sets: DataFrame, matches: DataFrame, top: int, quality: float
) -> DataFrame:
    """Add each set's k-th match (`last`), its similarity (`floor`) and the pruning threshold (`bar`).

    `floor` and `bar` are 0 for sets with fewer than `top` matches.
    """
    kth_matches = matches.filter(col("place") == top).selectExpr(
        "owner", "other AS last", "similarity AS floor"
    )
    return (
        sets.join(kth_matches, "owner", "left")
        .fillna({"floor": 0})
        .withColumn("bar", col("floor") / quality)
    )


def _compute_rare_item_overlaps(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the exact overlap of all pairs that share a rare item and whose similarity reaches the owner's `floor`.

    `most` is an upper bound on the overlap: the shorter suffix length at the first shared item.
    """
    rare_postings = postings.filter(col("slot") >= COMMON_ITEMS)
    # Spark sizes partitions by a join's input bytes, which are a poor predictor of the number of output pairs.
    n_masks, n_pairs = rare_postings.selectExpr(
        "count(*)", "coalesce(sum(uses), 0)"
    ).first()
    parallelism = postings.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, n_masks // MASKS_PER_TASK, n_pairs // PAIRS_PER_TASK
    )
    probe_df, index_df = (
        side.repartition(n_partitions, "item")
        for side in _split_probe_and_index(rare_postings, sets, WORDS)
    )
    max_overlap = _count_shared_bits(WORDS) + least("hidden", "other_hidden")
    # Express the threshold as an overlap so that bits are counted only once. The margin guards against rounding error.
    min_overlap = expr("(double(size) + other_size) * floor / (1 + floor) - 0.001D")
    return (
        probe_df.join(index_df.hint("merge"), "item")
        .filter(
            (col("owner") != col("other"))
            & (least("size", "other_size") > min_overlap)
            & (max_overlap > min_overlap)
        )
        .withColumns(
            {
                "most": least("left", "other_left"),
                "common": _count_shared_bits(COMMON_WORDS).cast("int"),
            }
        )
        .repartition(n_partitions, *PAIR)
        .groupBy(*SIZED_PAIR, "floor")
        .agg(expr("max(common) + count(*) AS shared"), F.max("most").alias("most"))
        .filter(_jaccard_similarity("shared") >= col("floor"))
        .drop("floor")
    )


def _find_common_item_candidates(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Find the candidate pairs that outrank the owner's k-th match on common items alone."""
    probe_df, index_df = _split_probe_and_index(
        postings.filter(col("slot") < COMMON_ITEMS), sets, COMMON_WORDS
    )
    bucket_keys = [floor(3 * log2(name)) for name in ("other_size", "other_left")]
    salt = expr(f"pmod(hash(other), other_uses div {SETS_PER_CLASS} + 1)")
    member = struct(
        "other", *(f"other_{name}" for name in ["size", "left", *COMMON_WORDS])
    )
    buckets = index_df.groupBy("item", *bucket_keys, salt).agg(
        F.min("other_size").alias("smallest"),
        F.max("other_left").alias("reach"),
        collect_list(member).alias("sets"),
    )
    return (
        lookup_join(
            probe_df.filter("left / size > bar"),
            buckets.hint("merge"),
            ["item"],
            "inner",
        )
        .filter(
            "least(left, reach) / (double(size) + smallest - least(left, reach)) > bar"
        )
        .select(*probe_df.columns, inline("sets"))
        .withColumns(
            {
                "most": least("left", "other_left"),
                "shared": _count_shared_bits(COMMON_WORDS),
            }
        )
        .filter(_beats_last_match())
        .selectExpr(*PAIR, "0L AS rare")
        .distinct()
    )


def _beats_last_match() -> Column:
    """Build a filter for pairs whose upper bound exceeds the threshold and that outrank the owner's k-th match."""
    similarity = _jaccard_similarity("shared")
    kth_similarity = col("floor")
    ranks_higher = (similarity >= kth_similarity) & (
        (col("other") < col("last")) | (similarity > kth_similarity)
    )
    return (
        (_jaccard_similarity("most") > col("bar"))
        & ranks_higher
        & (col("owner") != col("other"))
    )


def _split_probe_and_index(
    postings: DataFrame, sets: DataFrame, words: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the bitmask columns `words` to the postings, and return the probe and index sides of the self-join."""
    # Parquet columns are always nullable. Removing null checks makes the generated mask comparison code much shorter.
    masks = sets.withColumns({word: coalesce(word, lit(0)) for word in words})
    joined = lookup_join(
        postings.select("owner", "item", "uses", "left"),
        masks.hint("merge"),
        ["owner"],
        "inner",
    )
    columns = ["item", "owner", "size", "left", "hidden", *words]
    return joined.select(*columns, "last", "floor", "bar"), _rename_as_other(
        joined.filter("offered").select(*columns, "uses")
    )


def _rename_as_other(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(
            {"item": "item", "owner": "other"}.get(name, f"other_{name}")
            for name in df.columns
        )
    )


def _count_shared_bits(words: Sequence[str]) -> Column:
    """Count the bits set in both masks. Summing as doubles is exact here and avoids integer overflow checks."""
    return expr(
        " + ".join(f"double(bit_count({word} & other_{word}))" for word in words)
    )


def _jaccard_similarity(overlap_column: str) -> Column:
    return expr(f"{overlap_column} / (double(size) + other_size - {overlap_column})")


def _merged(*overlap_dfs: DataFrame) -> DataFrame:
    """Union and deduplicate the pairs, keeping the highest overlap count for each."""
    pairs = union_all(df.select(*SIZED_PAIR, "shared") for df in overlap_dfs)
    return pairs.groupBy(*SIZED_PAIR).agg(F.max("shared").alias("shared"))


def _select_top_matches(pairs: DataFrame, top: int) -> DataFrame:
    similarity_window = Window.partitionBy("owner").orderBy(desc("similarity"), "other")
    return (
        pairs.withColumn("similarity", _jaccard_similarity("shared"))
        .withColumn("place", row_number().over(similarity_window))
        .filter(col("place") <= top)
    )
