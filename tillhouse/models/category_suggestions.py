"""Suggest a top-level category for each product from its name tokens and brand.

Each term votes for the categories of the labelled products that contain it, weighted by how well
their labels agree. A labelled product is excluded from the counts for its own suggestion, so the
match rate is a leave-one-out accuracy, and mismatches are worth reviewing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.functions.text import normalize_text
from tillhouse.gold.categories import flatten_category_hierarchy
from tillhouse.operators.best import first_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize

# Added to a term's total count to reduce the weight of terms seen only once or twice.
VOTE_SMOOTHING = 1


def label_products(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Look up each catalog product's ``top_category_id``, or null if it cannot be resolved."""
    top_categories = flatten_category_hierarchy(categories).select(
        "category_id", "top_category_id"
    )
    return lookup(catalog, {"category_id": top_categories}, ["product_id"]).select(
        "product_id", "product_name", "brand", "top_category_id"
    )


def suggest_categories(products: DataFrame) -> DataFrame:
    """Add ``suggested_category_id``, falling back to the most common category if no term votes."""
    products = materialize(products)
    term = F.explode(_extract_terms()).alias("term")
    labelled_terms = products.select("top_category_id", term).dropna()
    counts = labelled_terms.groupBy(
        "term", F.col("top_category_id").alias("candidate")
    ).agg(F.count("*").alias("in_candidate"))
    totals = counts.groupBy("term").agg(F.sum("in_candidate").alias("in_all"))
    term_stats = materialize(counts.join(totals, "term"))

    label = F.col("top_category_id")
    support = F.col("in_candidate") - label.eqNullSafe(F.col("candidate")).cast("int")
    confidence = support / (
        F.col("in_all") - label.isNotNull().cast("int") + VOTE_SMOOTHING
    )
    # Integer votes sum exactly, which keeps tie-breaking deterministic.
    vote = (confidence**2 * 1e12).cast("bigint")
    # Repartition before exploding to avoid shuffling the much larger set of votes.
    repartitioned = products.repartition("product_id")
    terms = repartitioned.select("product_id", "top_category_id", term)
    scores = (
        lookup(terms, {"term": term_stats}, ["product_id"], "inner")
        .where(support > 0)
        .groupBy("product_id", "candidate")
        .agg(F.sum(vote).alias("score"))
    )
    best_candidates = first_per_key(
        scores, ["product_id"], [F.desc("score"), "candidate"]
    )
    suggestion = F.coalesce("candidate", _leave_one_out_mode(products))
    return products.join(best_candidates, "product_id", "left").select(
        "product_id", "top_category_id", suggestion.alias("suggested_category_id")
    )


def held_out_accuracy(suggestions: DataFrame) -> Report:
    """Report the number of labelled products and the accuracy of their suggestions."""
    is_correct = F.col("suggested_category_id").eqNullSafe(F.col("top_category_id"))
    metrics = suggestions.where(F.col("top_category_id").isNotNull()).agg(
        F.count("*").alias("labelled"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )
    return report("category suggestions", **metrics.first().asDict())


def _extract_terms() -> Column:
    words = F.regexp_extract_all(
        normalize_text("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    brand = F.when(
        normalize_text("brand") != "",
        F.concat(F.lit("brand:"), normalize_text("brand")),
    )
    return F.array_compact(F.array_union(words, F.array(brand)))


def _leave_one_out_mode(products: DataFrame) -> Column:
    """Return the most common category excluding the current row. Only the top two can qualify."""
    label = F.col("top_category_id")
    category_counts = products.where(label.isNotNull()).groupBy(label).count()
    top_two = category_counts.orderBy(F.desc("count"), label).take(2)
    sort_keys = []
    for category, count in top_two:
        remaining = F.lit(count).cast("bigint") - label.eqNullSafe(category).cast("int")
        candidate = F.lit(category).cast("bigint").alias("category")
        sort_keys.append(
            F.when(remaining > 0, F.struct((-remaining).alias("deficit"), candidate))
        )
    return F.array_min(F.array(*sort_keys))["category"] if sort_keys else F.lit(None)
