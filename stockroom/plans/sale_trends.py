"""Sales over time: stored daily summaries, rolling windows and a forecast per title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.plans.sales import sale_date

WINDOW_DAYS = 28
#: Size of the distinct-count sketch: its standard error is below one percent.
TITLES_LOG_K = 14
#: Size of the quantile sketch: its rank error is below half a percent.
PRICES_K = 1000


def dated_sales(sales: DataFrame) -> DataFrame:
    """``day, title, price`` of the sales whose date reads."""
    return sales.select(sale_date().alias("day"), "title", "price").filter("day IS NOT NULL")


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One row per day: exact count and amount, and sketches of titles and prices that merge."""
    return dated_sales(sales).groupBy("day").agg(
        F.count("*").alias("sales"),
        F.sum("price").alias("amount"),
        F.hll_sketch_agg("title", TITLES_LOG_K).alias("titles"),
        F.kll_sketch_agg_double("price", PRICES_K).alias("prices"),
    )


def rolling_summary(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """The ``days`` days up to each day with sales, from the daily summaries alone."""
    later = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("until")
    parts = daily.select(later, "*").join(daily.select(F.col("day").alias("until")), "until")
    merged = parts.groupBy("until").agg(
        F.sum("sales").alias("sales"),
        F.sum("amount").alias("amount"),
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("titles"),
        F.kll_merge_agg_double("prices").alias("prices"),
    )
    p50, p90 = (F.kll_sketch_get_quantile_double("prices", F.lit(q)) for q in (0.5, 0.9))
    return merged.select(F.col("until").alias("day"), "sales", "amount", "titles", p50.alias("p50"), p90.alias("p90"))


def forecast_titles(sales: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Expected sales of every title in the next ``days`` days, and the same for the last ones.

    A title is expected to sell at its mean daily rate since the table's first
    sale.  ``predicted`` uses only sales before the last ``days`` days, whose
    sales are ``actual``; ``previous`` are those of as many days before.
    """
    dated = dated_sales(sales)
    first, last = dated.agg(F.min("day"), F.max("day")).first()
    span = (last - first).days + 1 if last else 1
    age = F.datediff(F.lit(last).cast("date"), "day")  # 0 on the last day
    known = max(1, span - days)
    return dated.groupBy("title").agg(
        (F.count_if(age >= days) * (days / known)).alias("predicted"),
        F.count_if(age < days).alias("actual"),
        (F.count("*") * (days / span)).alias("forecast"),
        F.count_if((age >= days) & (age < 2 * days)).alias("previous"),
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Squared error of the forecast, and of repeating the period before."""
    actual = F.col("actual")
    return forecast.agg(
        F.sum((F.col("predicted") - actual) ** 2).alias("forecast_error"),
        F.sum((F.col("previous") - actual) ** 2).alias("repeat_error"),
    )
