"""Approximate usage metrics from fixed-size sketches that can be merged across tasks and days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.activity.calls import get_distinct_calls

PERIOD_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def estimate_active_users(calls: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct users over trailing 1-, 7- and 30-day windows for each day with user activity.

    The call log is scanned once to build one HyperLogLog sketch per day.
    """
    day = F.col("call_time").cast("date").alias("day")
    sketch = F.hll_sketch_agg("user_id", precision).alias("sketch")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        ).alias(name)
        for name, days in PERIOD_DAYS.items()
    ]
    return (
        calls.filter("user_id IS NOT NULL")
        .groupBy(day)
        .agg(sketch)
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(PERIOD_DAYS.values()) - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("activity_day"))
        .agg(F.min("age").alias("age"), *estimates)
        .filter("age = 0")
        .drop("age")
    )


def estimate_frequent_terms(calls: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find lowercased terms with a relative frequency of at least ``min_support`` in title or name searches.

    A frequent-items sketch avoids shuffling the long tail. Its error is below 10% of ``min_support``,
    so filtering at 90% of ``min_support`` produces no false negatives.
    """
    searches = calls.filter("search_text IS NOT NULL")
    terms = get_distinct_calls(
        searches, ["simple_search", "name_search"], "func", "search_text"
    )
    sketch = F.expr(
        f"approx_top_k(lower(search_text), {int(1.25 / min_support) + 1}, {int(50 / min_support)})"
    )
    return (
        terms.groupBy("func")
        .agg(sketch.alias("frequent"), F.count("*").alias("searches"))
        .select("func", "searches", F.inline("frequent"))
        .filter(F.col("count") >= 0.9 * min_support * F.col("searches"))
        .selectExpr("func", "item AS term", "count AS estimated_calls")
    )
