"""Weekly demand per item and state: a forecast for the coming weeks and a test of it on past ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.history import MICROS_PER_DAY, dedupe_purchases

WEEKS = 4
#: Weeks after which a past purchase counts half.
HALF_LIFE = 26
#: Purchases that a yearly pattern must outweigh to show.
SEASON_PRIOR = 200.0

_PAIR = ["item", "state"]


def weekly_counts(purchases: DataFrame) -> DataFrame:
    """Distinct purchases per item, state and week; weeks count from Monday, 29 December 1969, in UTC."""
    day = F.floor(F.unix_micros("purchased_at") / MICROS_PER_DAY)
    return (dedupe_purchases(purchases).select(F.trim("item").alias("item"), "state", F.floor((day + 3) / 7).cast("int").alias("week"))
            .dropna().groupBy(*_PAIR, "week").agg(F.count(F.lit(1)).alias("n")))


def expected_per_week(counts: DataFrame, starts: list[int], half_life: float = HALF_LIFE) -> DataFrame:
    """Expected weekly purchases of every pair of item and state from each start week, using only earlier weeks.

    Recent weeks weigh more. A pair's own count is drawn towards what its item and its state suggest on
    their own, the more so the less the pairs differ beyond chance: the mean of a gamma prior
    with Poisson counts. Returns item, state, ``start`` and ``rate``.
    """
    start = F.explode(F.array(*[F.lit(s) for s in starts])).alias("start")
    history = counts.select("*", start).where("week < start")
    weight = F.pow(F.lit(0.5), (F.col("start") - F.col("week") - 1) / half_life)
    pairs = history.groupBy("start", *_PAIR).agg(F.sum(weight * F.col("n")).alias("n"),
                                                 F.sum(weight * weight * F.col("n")).alias("noise"))
    total = history.groupBy("start").agg(F.min("week").alias("first"), F.sum(weight * F.col("n")).alias("n_all"))
    total = total.withColumn("weeks", F.aggregate(
        F.sequence(F.lit(0), F.col("start") - F.col("first") - 1), F.lit(0.0),
        lambda sum_, age: sum_ + F.pow(F.lit(0.5), age / half_life)))
    by_item = pairs.groupBy("start", "item").agg(F.sum("n").alias("n_item"))
    by_state = pairs.groupBy("start", "state").agg(F.sum("n").alias("n_state"))
    grid = (counts.select(*_PAIR).distinct().select("*", start).join(F.broadcast(total), "start", "left")
            .join(by_item, ["start", "item"], "left").join(by_state, ["start", "state"], "left")
            .join(pairs, ["start", *_PAIR], "left").fillna(0.0)
            .withColumn("usual", F.coalesce(F.try_divide(F.col("n_item") * F.col("n_state"), "n_all"), F.lit(0.0)))).checkpoint()
    # How far pairs depart from the usual share beyond what chance explains, squared and relative.
    surplus = F.sum((F.col("n") - F.col("usual")) ** 2 - F.col("noise")) / F.sum(F.col("usual") ** 2)
    spread = grid.where("usual > 0").groupBy("start").agg(F.greatest(surplus, F.lit(1e-4)).alias("spread"))
    shape = 1 / F.coalesce("spread", F.lit(1e-4))
    rate = F.col("usual") / F.col("weeks") * (shape + F.col("n")) / (shape + F.col("usual"))
    return (grid.join(F.broadcast(spread), "start", "left")
            .select("start", *_PAIR, F.when(F.col("usual") > 0, rate).otherwise(0.0).alias("rate")))


def yearly_pattern(counts: DataFrame, starts: list[int], weeks: int = WEEKS, prior: float = SEASON_PRIOR) -> DataFrame:
    """By how much each item usually sells more or less in a target week: ``start``, ``item``, ``week``, ``factor``.

    The five weeks around the same week of the year before are set against the item's
    year up to the start. Without a whole year of history there is no row.
    """
    sold = counts.groupBy("item", "week").agg(F.sum("n").alias("n"))
    first = sold.agg(F.min("week").alias("first"))
    start = F.explode(F.array(*[F.lit(s) for s in starts])).alias("start")
    target = F.explode(F.sequence(F.col("start"), F.col("start") + weeks - 1)).alias("week")
    past = sold.withColumnRenamed("week", "past").join(F.broadcast(first)).select("*", start).where(
        "past < start and past >= start - 54 and first <= start - 54")
    near = F.abs(F.col("past") - F.col("week") + 52) <= 2
    return (past.select("*", target).groupBy("start", "item", "week")
            .agg(F.sum(F.when(near, F.col("n")).otherwise(0)).alias("near"), (F.sum("n") * 5 / 54).alias("mean"))
            .select("start", "item", "week", ((F.col("near") + prior) / (F.col("mean") + prior)).alias("factor")))


def demand_forecast(purchases: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Actual and expected purchases per item and state for the last full weeks, and expected ones from this week on.

    One row per pair that occurs and week: the ``weeks`` before the current one, which holds the latest purchase,
    with expectations from purchases before the first of them; then the current week and those after it,
    from purchases before the current week. ``repeated_purchases`` is the count of the
    week before the test, for comparison.
    """
    counts = weekly_counts(purchases).checkpoint()
    now = counts.agg(F.max("week")).first()[0] or 0
    starts = [now - weeks, now]
    target = F.explode(F.sequence(F.col("start"), F.col("start") + weeks - 1)).alias("week")
    actual = counts.select(*_PAIR, "week", F.col("n").alias("actual"))
    repeated = counts.where(F.col("week") == now - weeks - 1).select(*_PAIR, F.col("n").alias("repeated"))
    known = F.col("week") < now
    return (expected_per_week(counts, starts).select("*", target)
            .join(yearly_pattern(counts, starts, weeks), ["start", "item", "week"], "left")
            .join(actual, [*_PAIR, "week"], "left").join(repeated, _PAIR, "left")
            .select(*_PAIR, F.date_from_unix_date((F.col("week") * 7 - 3).cast("int")).alias("week_start"),
                    F.when(known, F.coalesce("actual", F.lit(0))).alias("actual_purchases"),
                    (F.col("rate") * F.coalesce("factor", F.lit(1.0))).alias("expected_purchases"),
                    F.when(known, F.coalesce("repeated", F.lit(0))).alias("repeated_purchases")))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared error over the tested weeks: of the forecast, and of repeating the week before them."""
    error = lambda c: F.avg((F.col(c) - F.col("actual_purchases")) ** 2)
    return forecast.where("actual_purchases is not null").agg(
        F.count(F.lit(1)).alias("n_rows"), error("expected_purchases").alias("forecast_error"),
        error("repeated_purchases").alias("repeated_error"))
