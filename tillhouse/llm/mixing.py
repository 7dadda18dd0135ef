"""Mix sources to target weights by upsampling or downsampling their documents.

Only per-source totals are shuffled. The rates are joined back to the documents with a lookup, which
uses a broadcast join when there are few sources and a salted join otherwise.

Edge cases: a null size counts as zero. A null source is treated like any other source. Sources with
no positive weight or with zero size are excluded. Rows with the same id get the same random draw.
Existing columns with the same names as the added columns are replaced.
"""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import deterministic_uniform, unpack_row
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.storage.scratch import materialize

MAX_REPEATS = 3.0
NUM_CANDIDATE_SEEDS = 16


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size``, such as a word or token count, for each ``source`` as ``source_size``."""
    total = F.coalesce(F.sum(size.cast("long")), F.lit(0))
    return materialize(docs.groupBy("source").agg(total.alias("source_size")))


def with_cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    flagged_df = sizes.withColumn("unnamed", F.col("source").isNull())
    weight_idx = (F.col("place") - 1) % len(weights)
    return number_rows(flagged_df, ["unnamed", "source"], "place").select(
        "source",
        "source_size",
        F.lit(list(weights))[weight_idx.cast("int")].alias("weight"),
    )


def compute_mixing_rates(
    sources: DataFrame, share: float = 1.0, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Add ``target`` and sampling ``rate`` to rows of ``source``, ``source_size``, ``weight``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed by weight until no
    target exceeds its cap. If every source is capped, the mix is smaller than requested.
    """
    sources = materialize(sources)
    size = F.col("source_size")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = max_repeats * size

    # Water-filling: raise the target per unit of weight until no more sources reach their cap.
    unit_target, prev_num_uncapped = 0.0, None
    while unit_target < inf:
        is_uncapped = (weight > 0) & (unit_target * weight < cap)
        total, capped_total, uncapped_weight, num_uncapped = sources.agg(
            F.sum(size),
            F.sum(F.when(~is_uncapped & (weight > 0), cap).otherwise(0.0)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if num_uncapped == prev_num_uncapped:
            break
        unit_target = (
            max(unit_target, (share * total - capped_total) / uncapped_weight)
            if num_uncapped
            else inf
        )
        prev_num_uncapped = num_uncapped

    raw_target = F.when(weight > 0, unit_target * weight).otherwise(0.0)
    rate = F.when(size > 0, F.least(raw_target / size, F.lit(max_repeats))).otherwise(
        0.0
    )
    return sources.withColumns({"target": F.least(raw_target, cap), "rate": rate})


def with_best_seeds(
    docs: DataFrame,
    size: Column,
    rates: DataFrame,
    num_seeds: int = NUM_CANDIDATE_SEEDS,
) -> DataFrame:
    """Add to each source the candidate ``seed`` whose sampled size is closest to its target.

    Otherwise, a source with few documents or highly skewed sizes can miss its target by half.
    """
    planned_df = _with_mixing_plan(
        docs.select("doc_id", "source", size.alias("size")), rates
    )

    def evaluate_seed(seed: int) -> Column:
        sampled_size = F.sum(F.col("row.size") * _copy_count(F.lit(seed)))
        abs_error = F.abs(sampled_size - F.max("plan.target"))
        return F.struct(abs_error.alias("miss"), F.lit(seed).alias("seed"))

    best_seed = F.array_min(F.array(*map(evaluate_seed, range(num_seeds))))["seed"]
    seeds = planned_df.groupBy("key").agg(best_seed.alias("seed"))
    keyed_rates = rates.drop("seed").withColumn("key", F.struct("source"))
    return materialize(keyed_rates.join(seeds, "key", "left").drop("key"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability rate - floor(rate).

    Sampling hashes ``doc_id`` with the source's own seed, falling back to ``seed``, so it is stable
    across reruns and task retries. Rows keep their columns and gain a 1-based ``copy`` number.
    """
    source_seed = F.col("plan.seed") if "seed" in rates.columns else F.lit(None)
    copies = _copy_count(F.coalesce(source_seed, F.lit(seed)))
    copy_number = F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    sampled_df = _with_mixing_plan(docs, rates).select("row", copy_number.alias("copy"))
    return unpack_row(sampled_df, copy=F.col("copy"))


def build_mix_report(
    docs: DataFrame, size: str, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Report each row's ``doc_id``, ``size``, ``source_size``, ``target`` and sampled size (``taken``)."""
    df = docs.select(
        "doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size")
    )
    df = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    sampled_sizes = (
        mix_sources(df, rates, seed).groupBy("serial").agg(F.sum("size").alias("taken"))
    )
    planned_df = _with_mixing_plan(df, rates).select(
        "row.*", "plan.source_size", "plan.target"
    )
    return planned_df.join(sampled_sizes, "serial", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def _copy_count(seed: Column) -> Column:
    rate = F.coalesce(F.col("plan.rate"), F.lit(0.0))
    has_extra_copy = deterministic_uniform(seed, F.col("row.doc_id")) < rate - F.floor(
        rate
    )
    return F.floor(rate).cast("int") + has_extra_copy.cast("int")


def _with_mixing_plan(docs: DataFrame, rates: DataFrame) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    key = F.struct("source").alias("key")
    keyed_docs = docs.select(key, "doc_id", F.struct("*").alias("row"))
    plans = rates.select(key, F.struct("*").alias("plan"))
    return lookup(keyed_docs, {"key": plans}, ["doc_id"])
