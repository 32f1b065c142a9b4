"""Predict the risk that an active merchant receives no payments in the next three months."""

from datetime import date

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from ticketloom.functions.dates import utc_day
from ticketloom.learning.predictor import Predictor, area_under_curve
from ticketloom.operators.issues import technical_issues
from ticketloom.operators.orders import IS_PAID
from ticketloom.settings import DEFAULT_AS_OF, months_before
from ticketloom.sources.scratch import materialize
from ticketloom.sources.store import Metrics, open_store
from ticketloom.sources.tables import read_tables

# Point-in-time features for a business, as of the end of a quarter with at least one paid order.
_FEATURES = {
    "log_paid": "ln(paid)",
    "log_paid_late": "log1p(paid_late)",
    "log_paid_before": "log1p(paid_before)",
    "log_unpaid": "log1p(unpaid)",
    "idle_days": "datediff(next_start, last_paid_on)",
    "log_idle_days": "log1p(datediff(next_start, last_paid_on))",
    "log_issues": "log1p(issues)",
}


class DormancyModel(Predictor):
    """Predicts a dormancy ``risk`` between 0 and 1 for each row from ``build_quarterly_features``."""

    @classmethod
    def evaluate(cls, scored_df: DataFrame) -> Metrics:
        return {"area_under_curve": area_under_curve(scored_df, "risk", "went_dormant")}

    @classmethod
    def _examples(cls, history_df: DataFrame) -> DataFrame:
        return history_df.selectExpr(*_FEATURES, "double(went_dormant) AS label")

    @classmethod
    def _stages(cls, num_examples: int) -> list[Estimator | Transformer]:
        return [
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LogisticRegression(family="binomial", regParam=0.01),
        ]

    def _answer(self, model: PipelineModel) -> dict[str, Column]:
        return {"risk": vector_to_array(col("probability"))[1]}

    def _neutral_answer(self) -> dict[str, Column]:
        return {"risk": lit(0.5)}


def build_quarterly_features(
    orders: DataFrame, businesses: DataFrame, report: DataFrame, cutoff: date
) -> DataFrame:
    """Build features and a dormancy label for each known business and ``quarter`` with a paid order.

    ``went_dormant`` is true if the next quarter has no paid orders. Quarters are indexed relative to ``cutoff``,
    which must be the first day of a month, so quarter -1 ends at the cutoff. Features use only data from their
    own quarter and the previous one.
    """
    if cutoff.day != 1:
        raise ValueError("the cut-off must be the first day of a month")
    events_df = orders.selectExpr(
        "entity_id AS business_id",
        "created_at AS day",
        f"IF({IS_PAID}, 'paid', 'unpaid') AS kind",
    ).union(
        technical_issues(report)
        .filter("unresolved")
        .select("business_id", utc_day("analysed_at"), lit("issue"))
    )
    quarter_window = Window.partitionBy("business_id").orderBy("quarter")
    return (
        events_df.filter(f"day < DATE '{months_before(cutoff, -3)}'")
        .withColumn(
            "month", expr(f"int(months_between(trunc(day, 'month'), DATE '{cutoff}'))")
        )
        .groupBy("business_id", expr("int(floor(month / 3)) AS quarter"))
        .agg(
            expr("count_if(kind = 'paid') AS paid"),
            expr("count_if(kind = 'paid' AND pmod(month, 3) = 2) AS paid_late"),
            expr("count_if(kind = 'unpaid') AS unpaid"),
            expr("count_if(kind = 'issue') AS issues"),
            expr("max(day) FILTER (WHERE kind = 'paid') AS last_paid_on"),
        )
        .filter("paid > 0")
        .join(businesses.selectExpr("entity_id AS business_id"), "business_id")
        .withColumns(
            {
                "paid_before": zeroifnull(
                    F.sum("paid").over(quarter_window.rangeBetween(-1, -1))
                ),
                "went_dormant": count("*").over(quarter_window.rangeBetween(1, 1)) == 0,
                "next_start": expr(f"add_months(DATE '{cutoff}', 3 * (quarter + 1))"),
            }
        )
        .selectExpr(
            "business_id",
            "quarter",
            "went_dormant",
            *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
        )
    )


def predict_merchant_dormancy(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Score merchants that were active three full months ago, returning predicted risk and actual dormancy."""
    tables = read_tables(spark, data_dir, "fct_orders", "dim_businesses", "issue_rows")
    features_df = materialize(
        build_quarterly_features(*tables, months_before(as_of.replace(day=1), 3))
    )
    history_df = features_df.filter("quarter < -1")
    holdout_df = features_df.filter("quarter = -1")
    store = open_store(spark, output_dir, "dormancy_model")
    result = DormancyModel.train_and_score(
        history_df, holdout_df, store, tolerance=1e-4
    )
    return result.rows.select("business_id", "risk", "went_dormant")
