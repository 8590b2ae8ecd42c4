"""Count item co-occurrences within baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from officine.operators.joins import find_skewed_keys, add_salt_count

TILE_SIZE = 128


def count_cooccurrences(
    basket_items: DataFrame, tile_size: int | None = TILE_SIZE
) -> DataFrame:
    """Return each co-occurring item pair (`item_a < item_b`) with the number of `baskets` containing both.

    `basket_items` must hold distinct, non-null rows of `basket` and `item`, and is read twice. Every generated pair
    contributes to the result, so there is no candidate filtering. Identical baskets are expanded once and weighted
    by their count. A basket with more than `tile_size` items is hash-partitioned, and each pair of partitions forms
    a tile, so pair generation is spread across tasks and no task holds the whole basket. Pass `None` to skip tiling
    when all baskets are known to be small.
    """
    large_baskets = (
        find_skewed_keys(basket_items, ["basket"], tile_size) if tile_size else None
    )
    tiles = (
        add_salt_count(basket_items, large_baskets, ["basket"])
        .selectExpr(
            "*",
            "pmod(hash(item), parts) AS part",
            "explode(sequence(0, parts - 1)) AS partner",
        )
        .groupBy(
            "basket",
            expr("least(part, partner) AS low"),
            expr("greatest(part, partner) AS high"),
        )
        .agg(
            expr("sort_array(collect_list(IF(part <= partner, item, NULL))) AS lows"),
            expr("sort_array(collect_list(IF(part > partner, item, NULL))) AS highs"),
        )
    )
    distinct_tiles = (
        tiles.filter("size(lows) + size(highs) > 1")
        .groupBy(expr("low = high AS diagonal"), "lows", "highs")
        .agg(count("*").alias("copies"))
    )
    return (
        distinct_tiles.selectExpr("*", "posexplode(lows) AS (place, one)")
        .selectExpr(
            "copies",
            "one",
            "explode(IF(diagonal, slice(lows, place + 2, size(lows)), highs)) AS other",
        )
        .groupBy(
            expr("least(one, other) AS item_a"), expr("greatest(one, other) AS item_b")
        )
        .agg(F.sum("copies").alias("baskets"))
    )
