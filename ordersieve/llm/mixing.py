"""Mix sources to target weights by upsampling and downsampling their documents.

Uses only built-in Spark functions. The texts are scanned twice and are never shuffled, provided the
per-source table is small enough to broadcast. Only that table, which has one row per source, is
sorted in a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
)

from ordersieve.llm.corpus import (
    WORD_PATTERN,
    index_range,
    pack,
    deterministic_uniform,
    unpack_row,
    text_or_empty,
)
from ordersieve.operators.skew import SkewAwareGroups

# Maps a source column to its weight; evaluated on a table with one row per source.
WeightFunction = Callable[[Column], Column]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Look up weights by source name; the key None matches documents with a null source."""
    _check_weights([*weights.values(), default_weight])

    def get_weight(source: Column) -> Column:
        cases = [when(source.eqNullSafe(name), float(w)) for name, w in weights.items()]
        return coalesce(*cases, lit(float(default_weight)))

    return get_weight


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""
    _check_weights(pattern)

    def get_weight(source: Column) -> Column:
        index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in pattern])[index % len(pattern)]

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    scale: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``scale`` times the corpus size is allocated to the sources by weight. Each source
    is capped at ``max_repeats`` times its own size, and any excess is redistributed to the others
    by weight. A source's sampling rate is its target divided by its size. Each of its documents
    gets ``floor(rate)`` copies, plus one more with probability equal to the fractional part.

    Adds ``size`` (the word count of the full text, unless an expression is given), ``source_size``,
    ``target``, ``rate`` and ``copies``, overwriting input columns with the same names. Null or
    empty text has size 0. A null source is treated as a regular source, and a source with zero size
    or weight has rate 0. Sampling is deterministic on id and text, so reruns and duplicate rows get
    the same result; every duplicate counts towards its source's size. Empty input gives empty
    output.
    """
    if scale < 0 or max_repeats <= 0:
        raise ValueError("scale must not be negative, and max_repeats must be positive")
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)) if size is None else size
    sized_df = pack(
        docs,
        origin=struct(col("source").alias("source")),
        size=coalesce(size.cast("long"), lit(0)),
        draw=deterministic_uniform("mix", seed),
    )
    by_source = SkewAwareGroups(sized_df, ["origin"], spread_by=F.hash("draw"))
    sources_df = by_source.agg(F.sum("size").alias("source_size"))
    weighted_df = sources_df.withColumn("weight", weights(col("origin.source")))
    plan_df = by_source.join(_compute_sampling_rates(weighted_df, scale, max_repeats))
    base_copies = floor("rate")
    copies = base_copies + (col("draw") < col("rate") - base_copies).cast("long")
    plan_cols = {name: col(name) for name in ("size", "source_size", "target", "rate")}
    return unpack_row(plan_df, **plan_cols, copies=copies)


def mix_sources(docs: DataFrame, weights: WeightFunction, **options) -> DataFrame:
    """Return each row of ``docs`` unchanged, as many times as ``plan_mix`` specifies."""
    size = options.pop("size", None)
    required_cols = {name: col(name) for name in ("doc_id", "text", "source")}
    if size is not None:
        required_cols["size"], options["size"] = size, col("size")
    plan_df = plan_mix(pack(docs, **required_cols), weights, **options)
    return unpack_row(plan_df.select("row", explode(index_range(col("copies")))))


def _compute_sampling_rates(
    sources_df: DataFrame, scale: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget by water-filling in a single pass, without iterative redistribution.

    Each source receives ``level`` times its weight, up to its cap. Sources saturate in order of
    cap / weight. Each row computes a candidate level by assuming that exactly the preceding sources
    are saturated. A wrong assumption underestimates the level, so the maximum is the true level.
    """
    weight = col("weight")
    source_size = col("source_size")
    cap = when(weight > 0, source_size * float(max_repeats)).otherwise(0.0)
    saturation_order = Window.orderBy(try_divide(cap, weight), "origin")
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum(source_size).over(all_rows) * float(scale)
    remaining_budget = budget - coalesce(F.sum(cap).over(preceding), lit(0.0))
    remaining_weight = F.sum(weight).over(all_rows) - coalesce(
        F.sum(weight).over(preceding), lit(0.0)
    )
    levels_df = sources_df.withColumn(
        "level", coalesce(try_divide(remaining_budget, remaining_weight), lit(0.0))
    )
    targets_df = levels_df.withColumn(
        "target", least(cap, weight * F.max("level").over(all_rows))
    )
    rate = coalesce(try_divide("target", source_size), lit(0.0))
    return targets_df.withColumn("rate", rate).drop("weight", "level")


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("There must be weights, all finite and none negative")
