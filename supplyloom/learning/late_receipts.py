"""Predict the probability that a purchase order line arrives late, from order-time features.

A logistic regression uses the supplier's historical late rate as an offset and adjusts it for
material category, season and agreed lead time, to the extent the data supports. Supplier
cardinality is too high for one coefficient each, so supplier statistics are kept in a lookup table
joined to the lines. The fitted model therefore has a fixed size regardless of network size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, trunc

from supplyloom.functions.amounts import null_to_zero, safe_divide, total
from supplyloom.functions.dates import date_literal
from supplyloom.functions.statistics import log_odds
from supplyloom.operators import ordering
from supplyloom.operators.joins import lookup_join, merge_totals_by_key, stack
from supplyloom.runtime import checkpoint

CATEGORICAL_FEATURES = [
    "material_category",
    "calendar_month",
    "lead_weeks",
    "partner_category",
]

# Each supplier's late rate is smoothed with a prior worth this many lines at the overall rate.
_PRIOR_LINES = 12
# L2 regularisation strength, expressed as the inverse of the coefficients' prior variance.
_L2_PENALTY = 20
_NUM_HASHED_FEATURES = 512


def build_labeled_po_lines(po_items: DataFrame, partners: DataFrame) -> DataFrame:
    """Return distinct dated PO lines with their features and the ``was_late`` label, if known."""
    lines = po_items.dropna(subset=["order_date", "expected_delivery_date"]).selectExpr(
        "purchase_order_id",
        "line_number",
        "supplier_id",
        "order_date",
        "received_date",
        "received_date > expected_delivery_date AS was_late",
        "material_category",
        "string(month(order_date)) AS calendar_month",
        "string(datediff(expected_delivery_date, order_date) div 7) AS lead_weeks",
    )
    supplier_tiers = partners.selectExpr(
        "partner_id AS supplier_id", "partner_category"
    )
    return lookup_join(lines.distinct(), supplier_tiers, ["supplier_id"])


def filter_settled_before(lines: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the lines ordered and received before ``cutoff_date``."""
    cutoff = date_literal(cutoff_date)
    return lines.filter((col("order_date") < cutoff) & (col("received_date") < cutoff))


@dataclass(frozen=True)
class LatenessModel:
    """A fitted regression and the per-supplier delivery statistics it uses as input."""

    regression: GeneralizedLinearRegressionModel
    records: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "LatenessModel":
        """Fit the model on lines with known labels.

        Each line uses its supplier's statistics from earlier months only; including its own label
        would leak the target and overweight that feature. Lines with matching features and label
        are first aggregated into weighted examples, so the solver iterates over a small table.
        """
        month = trunc("order_date", "month")
        count_aggs = count_if("was_late").alias("late"), count("*").alias("lines")
        monthly_df = checkpoint(
            train_df.groupBy("supplier_id", month.alias("month")).agg(*count_aggs)
        )
        late_count, total_count = monthly_df.agg(total("late"), total("lines")).first()
        base_rate = (late_count + 1) / (total_count + 2)

        def supplier_offset(num_late: Column, num_lines: Column) -> Column:
            smoothed_rate = (num_late + base_rate * _PRIOR_LINES) / (
                num_lines + _PRIOR_LINES
            )
            return (log_odds(smoothed_rate) - log_odds(lit(base_rate))).alias("record")

        history_window = Window.partitionBy("supplier_id").orderBy("month")
        history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
        offset = supplier_offset(
            F.sum("late").over(history_window), F.sum("lines").over(history_window)
        )
        join_keys = ["supplier_id", "month"]
        examples_df = (
            lookup_join(
                train_df.withColumn("month", month),
                monthly_df.select(*join_keys, offset),
                join_keys,
            )
            .groupBy(
                *CATEGORICAL_FEATURES,
                F.round(null_to_zero("record"), 1).alias("record"),
                "was_late",
            )
            .agg(count("*").alias("weight"))
        )
        # One dummy example per class keeps the fit defined for empty or single-class training data.
        dummy_df = train_df.sparkSession.range(2, numPartitions=1)
        dummy_df = dummy_df.selectExpr(
            "id = 1 AS was_late", "0D AS record", "1L AS weight"
        )
        labeled_df = stack([examples_df, dummy_df]).withColumn(
            "label", col("was_late").cast("double")
        )
        estimator = GeneralizedLinearRegression(
            family="binomial",
            offsetCol="record",
            weightCol="weight",
            regParam=_L2_PENALTY / ((total_count + 2) * base_rate * (1 - base_rate)),
        )
        supplier_totals = merge_totals_by_key(["supplier_id"], monthly_df)
        supplier_stats = supplier_totals.select(
            "*", supplier_offset(col("late"), col("lines"))
        )
        return cls(
            estimator.fit(_with_features(checkpoint(labeled_df.hint("rebalance")))),
            supplier_stats,
        )

    def save(self, path: str) -> None:
        """Save the model to a directory, which must not already exist."""
        self.regression.save(f"{path}/regression")
        self.records.write.parquet(f"{path}/supplier_records")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LatenessModel":
        """Load a saved model."""
        regression = GeneralizedLinearRegressionModel.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/supplier_records"))

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``late_probability`` and, for comparison, the supplier's raw rate as ``baseline``.

        Both treat a supplier with no history as average.
        """
        joined_df = lookup_join(lines, self.records, ["supplier_id"]).withColumn(
            "record", null_to_zero("record")
        )
        overall_rate = self.records.agg(
            safe_divide(F.sum("late"), F.sum("lines"))
        ).scalar()
        return self.regression.transform(_with_features(joined_df)).select(
            *lines.columns,
            F.round("prediction", 6).alias("late_probability"),
            coalesce(safe_divide("late", "lines"), overall_rate, lit(0.0)).alias(
                "baseline"
            ),
        )


def compute_roc_auc(scored_df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute each score column's exact ROC AUC: P(a late line outranks an on-time line)."""
    labeled_df = scored_df.filter(col("was_late").isNotNull())
    score_counts = (
        labeled_df.unpivot("was_late", list(score_cols), "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            count_if("was_late").alias("late"),
            count_if(~col("was_late")).alias("punctual"),
        )
    )
    cumulative_df = ordering.add_running_total(
        score_counts, "up_to", "punctual", ["score"], within=["scorer"]
    )
    u_statistic = F.sum(col("late") * (col("up_to") - col("punctual") / 2))
    return cumulative_df.groupBy("scorer").agg(
        F.sum(col("late") + col("punctual")).alias("outcomes"),
        safe_divide(
            u_statistic, F.sum("late").cast("double") * F.sum("punctual")
        ).alias("area_under_roc"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    input_cols = ["record", *CATEGORICAL_FEATURES]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(df)
