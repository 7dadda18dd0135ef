"""Product category hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.hierarchy import build_ancestor_chains

LEVEL_COLUMNS = ("category_l1", "category_l2", "category_l3")


def flatten_category_hierarchy(categories_df: DataFrame) -> DataFrame:
    """Return each category with its position in the hierarchy.

    ``lineage`` holds the category's ID and its ancestors' IDs. ``LEVEL_COLUMNS`` hold the category
    names from the root down. These names, ``top_category_id`` and ``depth`` are null if the
    ancestor chain has a missing parent or a cycle.
    """
    chain = F.col("chain")
    path = F.when(F.element_at(chain, -1)["parent_id"].isNull(), F.reverse(chain))
    level_columns = [
        F.get(path, depth)["category_name"].alias(level)
        for depth, level in enumerate(LEVEL_COLUMNS)
    ]
    return build_ancestor_chains(categories_df, "category_id", "parent_id").select(
        "category_id",
        chain[0]["category_name"].alias("category_name"),
        chain["category_id"].alias("lineage"),
        path[0]["category_id"].alias("top_category_id"),
        (F.array_size(path) - 1).alias("depth"),
        *level_columns,
    )
