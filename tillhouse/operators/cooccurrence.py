"""Exact counts of item pairs that co-occur in at least two baskets, for baskets of any size.

Small baskets fit in one block and generate a bounded number of pairs per row. Large baskets are
pruned by prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006): each item is excluded from the largest one that contains it. A pair loses at most
one basket this way, so a pair with two is still found, and one lookup corrects its count. A single
huge basket therefore generates no pairs, and two generate only pairs that are in the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize, materialize_with_metrics

BLOCK_SIZE = 64

_PAIR = ["item_a", "item_b"]


def count_frequent_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_SIZE
) -> tuple[DataFrame, int]:
    """Count the ``baskets`` of each pair ``item_a`` < ``item_b``, keeping pairs with two or more.

    ``basket_items`` has one row per ``basket`` and ``item`` and is read more than once.
    ``block_size`` only affects performance. Returns the pairs and the total number of baskets.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    is_large = F.col("size") > block_size
    large_baskets, metrics = materialize_with_metrics(
        sizes, keep=is_large, baskets=F.count("*")
    )
    if large_baskets.isEmpty():
        counts = _count_pairs(_pairs_within_blocks(_packed(basket_items, "basket")))
    else:
        sized = lookup(basket_items, {"basket": large_baskets}, ["item"])
        small_pairs = _pairs_within_blocks(
            _packed(sized.where(F.col("size").isNull()), "basket")
        )
        large_items = sized.where(F.col("size").isNotNull()).select(
            F.struct("size", "basket").alias("basket"), "item"
        )
        counts = _count_with_large_baskets(
            small_pairs, materialize(large_items), block_size
        )
    return counts.where(F.col("baskets") >= 2), metrics["baskets"]


def _count_with_large_baskets(
    small_pairs: DataFrame, large_items: DataFrame, block_size: int
) -> DataFrame:
    """Count pairs over both small and large baskets. ``basket`` is a struct that sorts by size."""
    excluded = materialize(
        large_items.groupBy("item").agg(F.max("basket").alias("basket"))
    )
    pruned = large_items.join(excluded, ["item", "basket"], "left_anti")
    blocks = materialize(_split_into_blocks(pruned, block_size))
    candidates = materialize(
        _count_pairs(
            small_pairs.unionByName(_pairs_within_blocks(blocks)).unionByName(
                _pairs_across_blocks(blocks)
            )
        )
    )

    excluded_lookups = {item: excluded.toDF(item, f"{item}_basket") for item in _PAIR}
    basket_a = F.col("item_a_basket")
    basket_b = F.col("item_b_basket")
    # Only the smaller of the two excluded baskets can contain both items.
    probes = lookup(candidates, excluded_lookups, _PAIR).withColumns(
        {
            "basket": F.when(
                basket_a.isNotNull() & basket_b.isNotNull(), F.least(basket_a, basket_b)
            ),
            "item": F.when(basket_a <= basket_b, F.col("item_b")).otherwise(
                F.col("item_a")
            ),
        }
    )
    joined = lookup(
        probes, {("basket", "item"): large_items.withColumn("hidden", F.lit(1))}, _PAIR
    )
    return joined.select(
        *_PAIR, (F.col("baskets") + F.zeroifnull("hidden")).alias("baskets")
    )


def _packed(basket_items: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's sorted ``items``. Groups must be at most about one block in size."""
    return basket_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _split_into_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    block_count = F.ceil(F.col("basket.size") / block_size)
    block = F.pmod(F.xxhash64("item"), block_count)
    return _packed(basket_items.withColumn("block", block), "basket", "block")


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.where(F.size("items") > 1).select(
        "items", F.posexplode("items").alias("index", "item_a")
    )
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.select("item_a", F.explode(later_items).alias("item_b"))


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate pairs that span two blocks of a basket, distributing block pairs over all tasks."""
    earlier_block = F.explode(F.sequence(F.lit(0), F.col("block") - 1))
    replicated = blocks.where(F.col("block") > 0).select(
        "basket", F.col("items").alias("others"), earlier_block.alias("block")
    )
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_pairs = replicated.join(blocks, ["basket", "block"]).repartition(
        num_partitions, "items", "others"
    )
    exploded = block_pairs.select(F.explode("items").alias("one"), "others")
    item_pairs = exploded.select("one", F.explode("others").alias("other"))
    return item_pairs.select(
        F.least("one", "other").alias("item_a"),
        F.greatest("one", "other").alias("item_b"),
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR).agg(F.count("*").alias("baskets"))
