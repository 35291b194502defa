"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight. A source that would exceed the maximum number of epochs is capped,
and its excess is redistributed to the others. Each document is included once per whole epoch, and a seeded sample
covers the fractional epoch. Sources are never collected to the driver, so there can be any number of them.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from storetrail.llm.corpus import (
    unnest_columns,
    repartition_if_small,
    nest_columns,
    word_count,
)
from storetrail.operators.joins import broadcast_if_small, join_groups
from storetrail.operators.ranking import with_global_row_number
from storetrail.operators.running import RunningAggregate, compute_running_aggregates
from storetrail.workspace import snapshot

# Takes one row per ``source``, with its ``source_size`` in words, and adds ``weight``.
Weighting = Callable[[DataFrame], DataFrame]

# Split the 64-bit sampling keys (``draw``) into 4,096 range buckets to sort each source's documents.
_DRAW_BUCKET_WIDTH = 1 << 52


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    weight = array(*(lit(float(weight)) for weight in weights))[
        (col("rank") - 1) % len(weights)
    ]
    return lambda sources: with_global_row_number(
        sources, [asc_nulls_last("source")], "rank"
    ).withColumn("weight", weight)


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target`` for ``sources`` that have a size and a ``weight``.

    The targets sum to ``budget_share`` times the total size, unless every weighted source first reaches its cap of
    ``max_epochs`` times its size. Null, negative and non-finite weights are treated as 0.
    """
    if not (0 <= budget_share < math.inf and 0 <= max_epochs < math.inf):
        raise ValueError("The budget and the epochs must be finite and not negative.")
    raw_weight = col("weight").cast("double")
    weight = when((raw_weight > 0) & (raw_weight < math.inf), raw_weight).otherwise(0.0)
    cap = col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", least(cap, weight * level).alias("target")
            )
        level = (budget_share * total_size - max_epochs * capped_size) / uncapped_weight
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row of ``docs`` with the number of times it appears in a mix weighted by ``source``.

    Adds ``size`` (word count), ``source_size``, ``target`` (the source's target word count), ``copies`` and ``taken``
    (copies times size), replacing existing columns with those names. Documents are never split, and each source is
    within half a document of its target. The same rows and ``seed`` give the same mix regardless of partitioning.

    A null source is treated as a regular source. Null or empty texts have size 0 and are sampled like any other.
    Rows with the same ``doc_id``, ``text`` and ``source`` are all counted, and are sampled together.
    Empty input gives empty output.
    """
    sized_docs = nest_columns(
        repartition_if_small(docs),
        source=col("source"),
        size=word_count("text"),
        draw=xxhash64(lit(seed), "doc_id", "text"),
    )
    sampling_keys = snapshot(sized_docs.drop("row"), "draws")
    source_sizes = snapshot(
        sampling_keys.groupBy("source").agg(F.sum("size").alias("source_size")),
        "sources",
    )
    quotas = _with_sampling_cutoffs(
        sampling_keys, water_fill(weighting(source_sizes), budget_share, max_epochs)
    )
    is_sampled = (col("draw") <= col("last_draw")) | (
        col("draw") == col("closing_draw")
    )
    copies = col("whole_epochs") + is_sampled.eqNullSafe(True).cast("bigint")
    return unnest_columns(
        join_groups(sized_docs, broadcast_if_small(quotas), ["source"]),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=copies,
        taken=copies * col("size"),
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset: each row of ``docs``, unchanged, repeated as many times as ``plan_mix`` specifies."""
    nested_docs = nest_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    plan = plan_mix(nested_docs, weighting, budget_share, max_epochs, seed)
    return unnest_columns(
        plan.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def _with_sampling_cutoffs(sampling_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``whole_epochs`` and the sampling cutoffs for its fractional epoch.

    The sample includes all keys up to ``last_draw``, the last whose cumulative word count fits the budget, plus the
    later key ``closing_draw``, whose word count is closest to the remaining shortfall.
    """
    whole_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    budgets = targets.withColumn("whole_epochs", whole_epochs).withColumn(
        "missing", col("target") - col("whole_epochs") * col("source_size")
    )
    running_totals = compute_running_aggregates(
        sampling_keys,
        ["source"],
        "draw",
        {"so_far": RunningAggregate(F.sum, col("size"))},
        [F.sum("size").alias("size")],
        _DRAW_BUCKET_WIDTH,
    )
    running_totals = snapshot(running_totals, "ordered")

    within_budget = (col("so_far") <= col("missing")) & (col("missing") > 0)
    cutoffs = (
        join_groups(running_totals, broadcast_if_small(budgets), ["source"])
        .groupBy(*budgets.columns)
        .agg(
            F.max(when(within_budget, col("draw"))).alias("last_draw"),
            F.sum(when(within_budget, col("size")).otherwise(0)).alias("found"),
        )
    )
    cutoffs = snapshot(cutoffs, "fitting")

    shortfall = col("missing") - col("found")
    error = F.abs(col("size") - shortfall)
    closest_key = F.min(
        when(~within_budget & (error < shortfall), struct(error, "draw"))
    )["draw"]
    candidates = join_groups(running_totals, broadcast_if_small(cutoffs), ["source"])
    return snapshot(
        candidates.groupBy(*cutoffs.columns).agg(closest_key.alias("closing_draw")),
        "quotas",
    )
