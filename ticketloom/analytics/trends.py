"""Ticket and issue trends. Windows run over daily or weekly aggregates, so the date range bounds partition size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    posexplode,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from ticketloom.functions.dates import utc_day
from ticketloom.functions.labels import standard_category
from ticketloom.operators.issues import (
    component_issues,
    component_reports,
    join_ticket_columns,
)
from ticketloom.operators.listings import deduplicate_listings
from ticketloom.operators.orders import IS_PAID
from ticketloom.operators.relational import fill_calendar
from ticketloom.sources.scratch import materialize
from ticketloom.sources.tables import read_tables
from ticketloom.vocabulary import CATEGORIES, SEGMENTS


def daily_category_counts(report: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count ``tickets`` by creation ``day`` and standard issue ``category``."""
    categorized = (
        report.select("ticket_id", standard_category("category").alias("category"))
        .dropna()
        .distinct()
    )
    return (
        join_ticket_columns(categorized, tickets, "created_at")
        .groupBy("category", utc_day("created_at").alias("day"))
        .agg(count("*").alias("tickets"))
    )


def weekly_trend(daily_counts: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Compute gap-filled weekly ticket counts per category, with week-over-week change and a moving average."""
    weekly_counts = daily_counts.groupBy(
        "category", trunc("day", "week").alias("week_start")
    ).agg(F.sum("tickets").alias("tickets"))
    category_window = Window.partitionBy("category").orderBy("week_start")
    return fill_calendar(
        materialize(weekly_counts), "category", CATEGORIES, "week_start", step_days=7
    ).withColumns(
        {
            "weekly_change": col("tickets") - lag("tickets").over(category_window),
            "moving_mean": avg("tickets").over(
                category_window.rowsBetween(1 - window_weeks, 0)
            ),
        }
    )


def flag_spikes(
    report: DataFrame,
    tickets: DataFrame,
    baseline_days: int = 28,
    factor: int = 3,
    min_tickets: int = 3,
) -> DataFrame:
    """Flag spikes in each component's daily ticket count relative to its mean over the preceding calendar days."""
    baseline_window = (
        Window.partitionBy("component")
        .orderBy(unix_date("ticket_day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        component_reports(component_issues(report), tickets)
        .groupBy("component", utc_day("created_at").alias("ticket_day"))
        .agg(
            count_distinct("ticket_id").alias("tickets"),
            count_distinct("business_id").alias("businesses"),
        )
        .withColumn("earlier", zeroifnull(F.sum("tickets").over(baseline_window)))
        .selectExpr(
            "* EXCEPT (earlier)",
            f"earlier / {baseline_days} AS baseline",
            f"tickets >= {min_tickets} AND tickets * {baseline_days} >= earlier * {factor} AS is_spike",
        )
    )


def compute_daily_backlog(tickets: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count opened, closed and still-open tickets per segment and day.

    A close date earlier than the open date is clamped to the open date.
    """
    open_date = utc_day("created_at")
    close_date = when(isnotnull("solved_at"), greatest(open_date, utc_day("solved_at")))
    daily_counts = (
        deduplicate_listings(metadata)
        .join(tickets.withColumnRenamed("id", "ticket_id"), "ticket_id")
        .select(
            "business_type",
            posexplode(array(open_date, close_date)).alias("closes", "backlog_day"),
        )
        .dropna()
        .groupBy("business_type", "backlog_day")
        .agg(expr("sum(1 - closes) AS opened"), F.sum("closes").alias("closed"))
    )
    cumulative_window = Window.partitionBy("business_type").orderBy("backlog_day")
    filled_counts = fill_calendar(
        materialize(daily_counts), "business_type", SEGMENTS, "backlog_day"
    )
    return filled_counts.withColumn(
        "backlog", expr("sum(opened - closed)").over(cumulative_window)
    )


def count_monthly_tickets_and_orders(
    tickets: DataFrame, metadata: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count tickets, distinct orders and paid orders per business for each month with activity."""
    order_months = (
        orders.selectExpr(
            "order_id",
            "entity_id",
            "trunc(created_at, 'month') AS month",
            f"{IS_PAID} AS is_paid",
        )
        .dropna()
        .distinct()
        .selectExpr(
            "entity_id AS business_id",
            "month AS month_start",
            "false AS is_ticket",
            "is_paid",
        )
    )
    ticket_months = (
        deduplicate_listings(metadata)
        .filter("business_id IS NOT NULL")
        .join(tickets.withColumnRenamed("id", "ticket_id"), "ticket_id")
        .select(
            "business_id", trunc(utc_day("created_at"), "month"), lit(True), lit(False)
        )
    )
    return (
        order_months.union(ticket_months)
        .groupBy("business_id", "month_start")
        .agg(
            count_if("is_ticket").alias("tickets"),
            expr("count_if(NOT is_ticket) AS all_orders"),
            count_if("is_paid").alias("paid_orders"),
        )
        .selectExpr(
            "*",
            "try_divide(paid_orders, all_orders) AS paid_share",
            "try_divide(1000 * tickets, all_orders) AS tickets_per_1000_orders",
        )
    )


def weekly_issue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly ticket counts per issue category."""
    return weekly_trend(
        daily_category_counts(
            *read_tables(spark, data_dir, "issue_rows", "support_tickets")
        )
    )


def issue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a component's ticket count spikes above its recent baseline."""
    return flag_spikes(*read_tables(spark, data_dir, "issue_rows", "support_tickets"))


def daily_ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily number of open tickets per segment."""
    return compute_daily_backlog(
        *read_tables(spark, data_dir, "support_tickets", "ticket_metadata")
    )


def monthly_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's monthly ticket-to-order ratio and order success rate."""
    return count_monthly_tickets_and_orders(
        *read_tables(
            spark, data_dir, "support_tickets", "ticket_metadata", "fct_orders"
        )
    )
