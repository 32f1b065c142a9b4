"""Forecast daily ticket volume per issue category several weeks ahead."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, zeroifnull

from ticketloom.analytics.trends import daily_category_counts
from ticketloom.operators.relational import constant_rows
from ticketloom.settings import DEFAULT_AS_OF, months_before
from ticketloom.sources.scratch import materialize
from ticketloom.sources.tables import read_tables
from ticketloom.vocabulary import CATEGORIES

# Half-life of the exponentially weighted average that estimates a category's weekly level.
HALF_LIFE_WEEKS = 4
# Prior weight, in tickets, for shrinking a category's day-of-week seasonality towards that of all categories.
PATTERN_PRIOR_TICKETS = 500


def forecast_counts(
    daily_counts: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily ``forecast_tickets`` and ``actual_tickets`` per category, starting at ``start_date``.

    The forecast distributes a category's recent weekly level according to its day-of-week seasonality. The level
    weights recent weeks most so that it tracks changes. Seasonality is stable, so it uses the full history.
    """
    daily_counts = materialize(daily_counts)
    weeks = daily_counts.selectExpr(
        f"int(greatest(ceil(datediff(DATE '{start_date}', min(day)) / 7), 1))"
    ).scalar()
    date_spine = (
        constant_rows(daily_counts.sparkSession, "category", CATEGORIES)
        .withColumn("weeks", weeks)
        .selectExpr(
            "category", f"explode(sequence(-7 * weeks, {horizon_days - 1})) AS offset"
        )
        .selectExpr(
            "*",
            f"date_add(DATE '{start_date}', offset) AS day",
            "pmod(offset, 7) AS weekday",
        )
    )
    filled_counts = materialize(
        date_spine.join(daily_counts, ["category", "day"], "left").fillna(0)
    )

    def sum_over(column: str, *partition_cols: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*partition_cols))

    overall_share = try_divide(sum_over("tickets", "weekday"), sum_over("tickets"))
    share = (col("tickets") + overall_share * PATTERN_PRIOR_TICKETS) / (
        sum_over("tickets", "category") + PATTERN_PRIOR_TICKETS
    )
    # The window functions run after aggregation, on one row per category and weekday.
    weekday_forecasts = (
        filled_counts.filter("offset < 0")
        .withColumn("weight", expr(f"pow(2, floor(offset / 7) / {HALF_LIFE_WEEKS})"))
        .groupBy("category", "weekday")
        .agg(
            F.sum("tickets").alias("tickets"),
            expr("sum(weight * tickets) / sum(weight) AS recent"),
        )
        .select(
            "category",
            "weekday",
            zeroifnull(sum_over("recent", "category") * share).alias(
                "forecast_tickets"
            ),
        )
    )
    return (
        filled_counts.filter("offset >= 0")
        .join(weekday_forecasts, ["category", "weekday"])
        .selectExpr(
            "category",
            "day AS forecast_day",
            "forecast_tickets",
            "tickets AS actual_tickets",
        )
    )


def forecast_issue_volume(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest the four-week staffing forecast from one month before ``as_of``, returning forecasts and actuals."""
    daily_counts = daily_category_counts(
        *read_tables(spark, data_dir, "issue_rows", "support_tickets")
    )
    return forecast_counts(daily_counts, months_before(as_of, 1))
