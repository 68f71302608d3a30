"""Predict the probability that a new order misses its promised delivery date.

The model is a logistic regression on features known at order creation: delivery lead time, order size,
and the customer's historical late-delivery rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.runtime.scratch import stage
from starwake.schemas import ORDER_ITEMS, ORDERS
from starwake.sources.feed import changes

# Smoothing prior: a customer's history gets half weight at this many orders, so one late order cannot dominate.
_PRIOR_ORDERS = 10
# Knots, in days, of the piecewise-linear lead time features. Each adds its own slope below that lead time.
_LEAD_KNOTS = (4, 7, 30)


def build_order_outcomes(feed: DataFrame) -> DataFrame:
    """Return one row per order created in the feed, with its creation-time attributes and `was_late` label."""
    creation_columns = ("order_date", "delivery_date", "customer_id")
    decoded = changes(
        feed,
        ["entity", "op", "order_id", *creation_columns, "status", "commit_time"],
        [ORDERS, ORDER_ITEMS],
    )
    is_order_insert, is_line_insert = (
        f"op = 'c' and entity = '{entity.name}'" for entity in (ORDERS, ORDER_ITEMS)
    )
    return (
        decoded.groupBy("order_id")
        .agg(
            *(
                F.expr(
                    f"min_by({column}, seq) filter (where {is_order_insert}) as {column}"
                )
                for column in creation_columns
            ),
            F.expr(f"count_if({is_line_insert}) as line_count"),
            F.expr(
                "min(cast(commit_time as date)) filter (where status = 'COMPLETED') as completed_on"
            ),
        )
        .where("order_date is not null and delivery_date is not null")
        .selectExpr(
            "* except (completed_on)",
            "coalesce(completed_on > delivery_date, true) as was_late",
        )
    )


@dataclass(frozen=True)
class LatenessModel:
    """A fitted logistic regression with per-customer statistics.

    `customers` holds each customer's order count (`orders`) and late orders in excess of the average (`surplus`).
    """

    regression: LogisticRegressionModel
    customers: DataFrame

    @classmethod
    def train(cls, outcomes: DataFrame) -> LatenessModel:
        labelled = outcomes.withColumn("label", F.col("was_late").cast("double"))
        residual = F.col("label") - (labelled.agg(F.avg("label")).first()[0] or 0.0)
        customer_stats = stage(
            labelled.groupBy("customer_id").agg(
                F.count("*").alias("orders"), F.sum(residual).alias("surplus")
            )
        )
        # Exclude each order from its own customer's statistics to avoid target leakage.
        leave_one_out = labelled.join(
            customer_stats, "customer_id", "left"
        ).withColumns(
            {"orders": F.col("orders") - 1, "surplus": F.col("surplus") - residual}
        )
        # One all-zero example per class keeps the fit well-defined on small or single-class training sets.
        synthetic_examples = outcomes.sparkSession.range(2, numPartitions=1).select(
            F.col("id").cast("double"),
            array_to_vector(F.lit([0.0] * len(_feature_exprs()))),
        )
        training_data = (
            _with_features(leave_one_out)
            .select("label", "features")
            .union(synthetic_examples)
        )
        return cls(
            LogisticRegression(regParam=0.01, tol=1e-4).fit(training_data),
            customer_stats,
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `late_probability` to `orders`, given in the format returned by `build_order_outcomes`."""
        scored = self.regression.transform(
            _with_features(orders.join(self.customers, "customer_id", "left"))
        )
        return scored.select(
            *orders.columns,
            vector_to_array(F.col("probability"))[1].alias("late_probability"),
        )

    def save(self, path: str) -> None:
        self.customers.write.parquet(f"{path}/customers")
        self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatenessModel:
        return cls(
            LogisticRegressionModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/customers"),
        )


def _feature_exprs() -> list[str]:
    lead_days = "greatest(datediff(delivery_date, order_date), 0)"
    return [
        *(f"greatest({knot} - {lead_days}, 0)" for knot in _LEAD_KNOTS),
        "ln(1 + line_count)",
        "least(line_count, 30)",
        f"coalesce(surplus / (orders + {_PRIOR_ORDERS}), 0)",
    ]


def _with_features(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(_feature_exprs())})"))
    )
