"""Quantity forecasts and amount estimates, fitted only on data up to ``last_known``."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    explode,
    first,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    ln,
    map_from_entries,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from panelspark.functions.numbers import array_median, ratio
from panelspark.functions.periods import month_number, year_and_month
from panelspark.operators.facts import fact_month_index, sum_by
from panelspark.operators.scaling import broadcast_if_small, evaluate_once
from panelspark.sources.workspace import materialize

_SERIES_KEYS = ["entity_code", "category"]
# Clip monthly log deviations so that an outlier, such as a stray digit, cannot distort seasonality.
_MAX_DEVIATION = 0.5


def _build_histories(facts: DataFrame, cutoff: int, *measures: str) -> DataFrame:
    """Collect the months with a positive quantity for each entity and category.

    Months up to and including ``cutoff`` go in ``known``, and the rest in ``later``.
    """
    series = (
        sum_by(facts, *_SERIES_KEYS, fact_month_index().alias("month"))
        .filter(col("qty") > 0)
        .groupBy(*_SERIES_KEYS)
        .agg(sort_array(collect_list(struct("month", *measures))).alias("months"))
    )
    return series.select(
        *_SERIES_KEYS,
        F.filter("months", lambda obs: obs["month"] <= cutoff).alias("known"),
        F.filter("months", lambda obs: obs["month"] > cutoff).alias("later"),
    )


def _estimate_month_effects(histories: DataFrame) -> DataFrame:
    """Map each month to its mean log deviation, per category (``own``) and pooled (``common``)."""
    with_level = evaluate_once(histories, level=array_median(col("known.qty")))
    deviation = ln(col("qty") / col("level"))
    clipped = least(greatest(deviation, lit(-_MAX_DEVIATION)), lit(_MAX_DEVIATION))
    # Fixed-point sums (integer millionths) are order-independent, so the forecast is deterministic.
    sums = (
        with_level.select("category", "level", inline("known"))
        .groupBy("category", "month")
        .agg(
            F.sum((clipped * 1e6).cast("bigint")).alias("sum"),
            (count("*") * 1e6).alias("scale"),
        )
    )
    month_window = Window.partitionBy("month")
    effects = sums.select(
        "category",
        struct("month", col("sum") / col("scale")).alias("own"),
        struct(
            "month", F.sum("sum").over(month_window) / F.sum("scale").over(month_window)
        ).alias("common"),
    )
    return (
        effects.withColumn("common", collect_set("common").over(Window.partitionBy()))
        .groupBy("category")
        .agg(
            map_from_entries(collect_list("own")).alias("own"),
            map_from_entries(first("common")).alias("common"),
        )
    )


def demand_forecast(
    facts: DataFrame, last_known: date, horizon: int = 3, recent_months: int = 5
) -> DataFrame:
    """Forecast the quantity per entity and category for the months after ``last_known``.

    Each recent observation in a series is projected using its category's change between the same
    two months a year earlier, which captures both seasonality and trend. The forecast is the median
    projection, so it is robust to one missing or duplicated file. A category with too little
    history falls back to the change across all categories. ``naive_qty`` (the last known monthly
    total) and ``actual_qty`` (where available) are included for evaluation.
    """
    cutoff = month_number(last_known.year, last_known.month)
    histories = materialize(
        _build_histories(facts, cutoff, "qty").filter(size("known") > 0)
    )
    target = col("target")

    def project_to_target(obs: Column) -> Column:
        log_changes = (
            try_element_at(effects, target - 12)
            - try_element_at(effects, obs["month"] - 12)
            for effects in ("own", "common")
        )
        return obs["qty"] * exp(coalesce(*log_changes, lit(0)))

    forecast_grid = (
        histories.join(
            broadcast_if_small(_estimate_month_effects(histories)), "category"
        )
        .withColumn("recent", F.slice(reverse("known"), 1, recent_months))
        .withColumn(
            "target", explode(lit(list(range(cutoff + 1, cutoff + horizon + 1))))
        )
    )
    return evaluate_once(
        forecast_grid, guesses=transform("recent", project_to_target)
    ).select(
        *_SERIES_KEYS,
        *year_and_month(target),
        col("recent")[0]["qty"].alias("naive_qty"),
        try_element_at(map_from_entries("later"), target).alias("actual_qty"),
        array_median(col("guesses")).alias("forecast_qty"),
    )


def estimate_amounts(facts: DataFrame, last_known: date) -> DataFrame:
    """Estimate the amounts of the months after ``last_known`` from their quantities.

    Prices vary more between entities than over time, so ``est_amount`` uses the median monthly
    ticket (amount per unit) of each entity and category. A series without price history falls back
    to its category's ticket, and a new category to the overall ticket. ``baseline_amount`` always
    uses the category's ticket.
    """
    cutoff = month_number(last_known.year, last_known.month)
    priced_months = F.filter("known", lambda obs: obs["amount"] > 0)
    histories = materialize(
        _build_histories(facts, cutoff, "qty", "amount").withColumn(
            "known", priced_months
        )
    )
    global_window = Window.partitionBy()
    overall_ticket = ratio(
        F.sum("amount").over(global_window), F.sum("qty").over(global_window)
    )
    category_tickets = (
        histories.select("category", inline_outer("known"))
        .groupBy("category")
        .agg(F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
        .select(
            "category",
            ratio(col("amount"), col("qty")).alias("category_ticket"),
            overall_ticket.alias("any_ticket"),
        )
    )
    tickets = transform("known", lambda obs: ratio(obs["amount"], obs["qty"]))
    series = histories.join(broadcast_if_small(category_tickets), "category")
    series = evaluate_once(series, tickets=tickets)
    est_ticket = coalesce(
        array_median(col("tickets")), "category_ticket", "any_ticket", lit(0)
    )
    qty, amount = col("qty"), col("amount")
    return series.select(
        *_SERIES_KEYS, "category_ticket", est_ticket.alias("ticket"), inline("later")
    ).select(
        *_SERIES_KEYS,
        *year_and_month(col("month")),
        qty,
        when(amount > 0, amount).alias("actual_amount"),
        (qty * coalesce("category_ticket", lit(0))).alias("baseline_amount"),
        (qty * col("ticket")).alias("est_amount"),
    )
