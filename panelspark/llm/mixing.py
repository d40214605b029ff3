"""Mix sources to target weights using capped water-filling.

Sizes are word counts. The sampling plan has one row per source and determines how many copies of
each document to emit, so text is never shuffled by source: one scan computes document sizes and a
second replicates the documents.

Edge cases: a null source is treated as a separate source. A null or empty text has size 0 and is
sampled like any other. Rows with the same source, id (including null) and size are all counted and
get the same number of copies. Empty input produces empty output. Other columns pass through, but
are overwritten if they share a name with an added column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from panelspark.llm.words import tokenize_column
from panelspark.operators.ordering import with_row_numbers
from panelspark.operators.scaling import broadcast_if_small
from panelspark.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]
_SAMPLE_KEY_RANGE = 1 << 62
# A document is large if its size exceeds source_size / _MAX_LARGE_DOCS.
_MAX_LARGE_DOCS = 1000


def with_repetitions(
    docs: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add per-document ``size`` and ``copies``, and per-source ``source_size`` and ``target``.

    The total word budget is ``scale`` times the corpus word count. ``weights`` is either a mapping,
    where missing sources default to 0, or a sequence cycled over the sources in code point order
    with nulls last. Each source is capped at ``max_epochs`` epochs; if the caps leave too few
    words, the output is smaller than requested.
    """
    sized_docs = docs.withColumn(
        "size", F.size(tokenize_column(text_column)).cast("long")
    )
    sample_key = pmod(xxhash64(lit(seed), id_column, "size"), lit(_SAMPLE_KEY_RANGE))
    source = col(source_column).cast("string")
    join_key = struct(
        source.isNull().alias("is_null"), coalesce(source, lit("")).alias("name")
    )
    candidates = materialize(
        sized_docs.select(join_key.alias("source"), sample_key.alias("ticket"), "size")
    )

    sources = materialize(
        candidates.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    plan = _plan_epoch_sampling(
        candidates, water_fill(_with_weights(sources, weights), scale, max_epochs)
    )

    # Nest the document columns in a struct to avoid name collisions with the plan columns.
    nested_docs = sized_docs.select(
        struct("*").alias("doc"), join_key.alias("key"), sample_key.alias("ticket")
    )
    joined = nested_docs.join(broadcast_if_small(plan), col("key") == col("source"))
    is_sampled = expr(
        "coalesce(try_element_at(verdicts, ticket), ticket <= cut, false)"
    )
    copies = col("epochs") + is_sampled.cast("int")
    doc = col("doc").withField("source_size", col("source_size"))
    doc = doc.withField("target", col("target")).withField("copies", copies)
    return joined.select(doc.alias("doc")).select("doc.*")


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Replicate documents by the counts from :func:`with_repetitions`, keeping the input columns."""
    column_defaults = {
        "id_column": "doc_id",
        "text_column": "text",
        "source_column": "source",
    }
    input_columns = [
        col(options.pop(option, name)).alias(name)
        for option, name in column_defaults.items()
    ]
    docs_with_copies = with_repetitions(
        docs.select(struct("*").alias("row"), *input_columns), weights, **options
    )
    return docs_with_copies.select(
        "row", explode(array_repeat(lit(0), "copies"))
    ).select("row.*")


def water_fill(sources: DataFrame, scale: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` word count computed from the ``source_size`` and ``weight`` columns.

    Each source is allocated its weight times a common level. Allocations above their cap are
    clamped, which raises the level for the others, until no further source exceeds its cap.
    """
    if scale < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
        raise ValueError(
            "scale must not be negative, and max_epochs must be a whole number from 1"
        )
    sources = materialize(sources)
    budget = scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        totals = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        )
        capped_size, uncapped_weight = totals.first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none below 0")
    weight_array = array(*(lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        keys = [
            struct(lit(name is None).alias("is_null"), lit(name or "").alias("name"))
            for name in weights
        ]
        weight = try_element_at(
            map_from_arrays(array(*keys), weight_array), col("source")
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    weight = weight_array[((col("position") - 1) % len(values)).cast("int")]
    return with_row_numbers(sources, ["source"]).select(
        *sources.columns, weight.alias("weight")
    )


def _plan_epoch_sampling(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and sample the documents for its final partial epoch.

    Bernoulli sampling would miss the target of a small source by a wide margin. Instead, each
    source's few large documents are sampled sequentially, with the decisions stored in
    ``verdicts``. Small documents then fill the remaining budget (``room``) in order of sample key
    (``ticket``), up to a threshold (``cut``).
    """
    size = col("size")
    source_size = col("source_size")
    candidates = candidates.groupBy("source", "ticket").agg(F.sum(size).alias("size"))
    candidates = candidates.join(
        broadcast_if_small(targets.select("source", source_size)), "source"
    )
    is_large = size * _MAX_LARGE_DOCS > source_size
    largest_first = sort_array(collect_list(struct(size, "ticket")), asc=False)
    large_docs = (
        candidates.filter(is_large).groupBy("source").agg(largest_first.alias("large"))
    )

    epochs = coalesce(floor(try_divide("target", source_size)), lit(0)).cast("int")
    empty_decisions = array().cast("array<boolean>")
    initial_state = _sampling_state(
        col("target") - epochs * source_size, source_size, empty_decisions
    )
    state = aggregate(coalesce("large", array()), initial_state, _sample_large_doc)
    plan = targets.join(large_docs, "source", "left").withColumns(
        {"epochs": epochs, "state": state}
    )
    decisions = map_from_arrays("large.ticket", "state.taken").alias("verdicts")
    plan = materialize(plan.select(*targets.columns, "epochs", decisions, "state.room"))

    small_docs = _with_cumulative_size(candidates.filter(~is_large))
    small_docs = small_docs.join(
        broadcast_if_small(plan.select("source", "room")), "source"
    )
    sampled_small_docs = small_docs.filter(col("running") - size / 2 < col("room"))
    return plan.join(
        sampled_small_docs.groupBy("source").agg(F.max("ticket").alias("cut")),
        "source",
        "left",
    )


def _sampling_state(
    remaining_budget: Column, unprocessed_size: Column, decisions: Column
) -> Column:
    return struct(
        remaining_budget.alias("room"),
        unprocessed_size.alias("undrawn"),
        decisions.alias("taken"),
    )


def _sample_large_doc(state: Column, lot: Column) -> Column:
    """Decide whether to sample one large document and return the updated sampling state.

    The sampling probability is the remaining budget divided by the unprocessed size. If either
    choice would make the target unreachable, pick the one with the smaller error instead.
    """
    excess = lot.size - state.room
    shortfall = state.room - (state.undrawn - lot.size)
    bernoulli_draw = lot.ticket / _SAMPLE_KEY_RANGE * state.undrawn < state.room
    is_sampled = when(greatest(excess, shortfall) > 0, excess < shortfall).otherwise(
        bernoulli_draw
    )
    remaining_budget = state.room - is_sampled.cast("int") * lot.size
    return _sampling_state(
        remaining_budget,
        state.undrawn - lot.size,
        array_append(state.taken, is_sampled),
    )


def _with_cumulative_size(candidates: DataFrame) -> DataFrame:
    """Add a per-source running total of sizes in sample key order, using 4,096 equal-width buckets."""
    candidates = candidates.withColumn("stratum", shiftright("ticket", 50))
    bucket_totals = candidates.groupBy("source", "stratum").agg(
        F.sum("size").alias("total")
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy("source").orderBy("stratum")
    ) - col("total")
    offsets = bucket_totals.select("source", "stratum", bucket_offset.alias("before"))
    bucket_cumsum = F.sum("size").over(
        Window.partitionBy("source", "stratum").orderBy("ticket")
    )
    return candidates.join(offsets, ["source", "stratum"]).withColumn(
        "running", col("before") + bucket_cumsum
    )
