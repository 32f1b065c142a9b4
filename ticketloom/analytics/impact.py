"""Impact of issues on the reporting merchants' orders, paid volume and verification status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    unix_date,
    unix_micros,
    zeroifnull,
)

from ticketloom.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_day
from ticketloom.functions.labels import standard_category
from ticketloom.functions.numbers import sum_euros
from ticketloom.functions.text import has_text, is_blank
from ticketloom.operators.issues import (
    component_issues,
    component_reports,
    technical_issues,
    join_ticket_columns,
)
from ticketloom.operators.orders import (
    distinct_paid_orders,
    filter_orders_by_business,
    paid_orders,
    paid_volume,
)
from ticketloom.operators.relational import join_lookup
from ticketloom.settings import DEFAULT_RULES, SegmentRules
from ticketloom.sources.scratch import materialize
from ticketloom.sources.tables import read_tables

VERIFICATION_CATEGORY = "KYC & Verification"


def summarize_merchants(
    report: DataFrame, orders: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per business in the report with its latest segment, ticket and issue metrics and recent orders."""
    report = report.filter("business_id IS NOT NULL")
    ticket_stats = (
        report.withColumns(
            {"is_issue": has_text("category"), "unresolved": is_blank("resolution")}
        )
        .groupBy("business_id", "ticket_id")
        .agg(
            expr("max(struct(analysed_at, row_no, business_type)) AS latest"),
            expr("bool_or(is_issue AND unresolved) AS is_open"),
            expr("max(analysed_at) FILTER (WHERE is_issue) AS issue_at"),
        )
        .groupBy("business_id")
        .agg(
            expr("max(latest).business_type AS business_type"),
            count("*").alias("tickets"),
            count("issue_at").alias("issue_tickets"),
            count_if("is_open").alias("unresolved_tickets"),
            F.max("issue_at").alias("last_issue_at"),
        )
    )
    top_components = (
        component_issues(report)
        .groupBy("business_id", "component")
        .agg(count_distinct("ticket_id").alias("tickets"))
        .groupBy("business_id")
        .agg(expr("min_by(component, struct(-tickets, component)) AS top_component"))
    )
    return (
        ticket_stats.join(top_components, "business_id", "left")
        .join(
            paid_volume(paid_orders(orders, rules.recent_since)), "business_id", "left"
        )
        .selectExpr(
            "business_id",
            "business_type",
            "tickets",
            "issue_tickets",
            "unresolved_tickets",
            "top_component",
            "last_issue_at",
            "coalesce(order_count, 0) AS paid_orders",
        )
    )


def compute_revenue_at_risk(
    report: DataFrame,
    tickets: DataFrame,
    orders: DataFrame,
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum the recent paid volume of businesses with unresolved issues on unsolved tickets, per component.

    A business is counted once per component, and its full volume is attributed to each of its components.
    """
    unresolved = component_issues(report).filter(
        "unresolved AND business_id IS NOT NULL"
    )
    open_issues = materialize(
        component_reports(unresolved, tickets.filter("solved_at IS NULL"))
    )
    backlog = open_issues.groupBy("component").agg(
        count_distinct("ticket_id").alias("open_tickets"),
        F.min("created_at").alias("oldest_open_at"),
    )
    volume = paid_volume(
        distinct_paid_orders(
            filter_orders_by_business(orders, open_issues), rules.recent_since
        )
    )
    return (
        join_lookup(
            open_issues.select("component", "business_id").distinct(),
            volume,
            ["business_id"],
            "left",
        )
        .groupBy("component")
        .agg(
            count("*").alias("businesses"),
            sum_euros(F.sum("total_amount_eur")).alias("volume_eur"),
        )
        .join(backlog, "component")
        .select(
            "component", "open_tickets", "businesses", "oldest_open_at", "volume_eur"
        )
    )


def compare_orders_around_tickets(
    report: DataFrame, tickets: DataFrame, orders: DataFrame, days: int = 7
) -> DataFrame:
    """Aggregate a business's paid orders in the ``days`` before and after each ticket with a technical issue.

    Also returns the date of the last paid order before the ticket. To avoid a range join, tickets and orders are
    aggregated to one row per business and day, and sliding window totals are joined back to the tickets.
    """
    issue_tickets = (
        technical_issues(report)
        .filter("business_id IS NOT NULL")
        .select("ticket_id", "business_id")
        .distinct()
    )
    issue_tickets = join_ticket_columns(issue_tickets, tickets, "created_at")
    issue_tickets = materialize(
        issue_tickets.select(
            "ticket_id", "business_id", utc_day("created_at").alias("ticket_day")
        )
    )
    order_events = distinct_paid_orders(
        filter_orders_by_business(orders, issue_tickets)
    ).selectExpr(
        "business_id", "created_at AS ticket_day", "true AS is_order", "pay_amount_eur"
    )
    daily_window = Window.partitionBy("business_id").orderBy(unix_date("ticket_day"))
    before_window = daily_window.rangeBetween(-days, -1)
    after_window = daily_window.rangeBetween(1, days)
    history_window = daily_window.rangeBetween(Window.unboundedPreceding, -1)
    rolling_totals = (
        order_events.union(
            issue_tickets.selectExpr("business_id", "ticket_day", "false", "NULL")
        )
        .groupBy("business_id", "ticket_day")
        .agg(
            count_if("is_order").alias("orders"),
            F.sum("pay_amount_eur").alias("eur"),
            expr("bool_or(NOT is_order) AS has_ticket"),
        )
        .withColumns(
            {
                "orders_before": zeroifnull(F.sum("orders").over(before_window)),
                "orders_after": zeroifnull(F.sum("orders").over(after_window)),
                "eur_before": sum_euros(F.sum("eur").over(before_window)),
                "eur_after": sum_euros(F.sum("eur").over(after_window)),
                "last_paid_on": expr("max(IF(orders > 0, ticket_day, NULL))").over(
                    history_window
                ),
            }
        )
        .filter("has_ticket")
        .drop("orders", "eur", "has_ticket")
    )
    return join_lookup(issue_tickets, rolling_totals, ["business_id", "ticket_day"])


def summarize_verification_status(
    report: DataFrame, tickets: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count businesses per verification component: never verified, or verified before or after their first report."""
    micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
    verification_issues = component_issues(report).filter(
        standard_category("category") == VERIFICATION_CATEGORY
    )
    return (
        component_reports(verification_issues, tickets)
        .groupBy("component", "business_id")
        .agg(F.min("created_at").alias("reported_at"))
        .join(businesses.withColumnRenamed("entity_id", "business_id"), "business_id")
        .withColumn(
            "micros",
            unix_micros("verification_first_success_at") - unix_micros("reported_at"),
        )
        .groupBy("component")
        .agg(
            count("*").alias("businesses"),
            expr("count_if(micros IS NULL) AS never_verified"),
            expr("count_if(micros <= 0) AS verified_before"),
            expr("count_if(micros > 0) AS verified_after"),
            expr(
                f"avg(micros) FILTER (WHERE micros > 0) / {micros_per_day} AS mean_days_to_verify"
            ),
        )
    )


def merchant_issue_dashboard(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each merchant's issue history and paid orders in one row."""
    return summarize_merchants(
        *read_tables(spark, data_dir, "issue_rows", "fct_orders"), rules
    )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Report the paid volume of merchants with unresolved issues, per component."""
    return compute_revenue_at_risk(
        *read_tables(spark, data_dir, "issue_rows", "support_tickets", "fct_orders"),
        rules,
    )


def orders_around_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a merchant's paid orders in the week before and the week after each reported issue."""
    return compare_orders_around_tickets(
        *read_tables(spark, data_dir, "issue_rows", "support_tickets", "fct_orders")
    )


def verification_friction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether merchants that hit a verification issue were eventually verified."""
    return summarize_verification_status(
        *read_tables(spark, data_dir, "issue_rows", "support_tickets", "dim_businesses")
    )
