"""Predict order return probability by logistic regression on features available before the order completes."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model import PAYMENT_METHODS
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, materialize_measured

# Smoothing pseudocount: each return rate is shrunk towards the shop-wide rate by adding this many average orders.
_PRIOR_ORDERS = 12


def predict_return_risk(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    score_from: date,
) -> DataFrame:
    """Train on completed orders dated before ``score_from``, and predict return ``risk`` for those on or after it.

    The features are the order's amount, size and payment methods, and the return rates of its categories and customer
    in the training set. ``returned`` is included in the output for evaluation only.
    """
    is_returned = F.col("status") == "Returned"
    completed_orders, (training_count, return_count) = materialize_measured(
        orders.filter(
            F.col("status").isin("Delivered", "Returned")
            & F.col("order_date").isNotNull()
        ).select(
            "order_id",
            "customer_id",
            "order_amount",
            is_returned.alias("returned"),
            F.when(F.col("order_date") < score_from, is_returned.cast("int")).alias(
                "label"
            ),
        ),
        F.struct(F.count("label"), F.count_if(F.col("label") == 1)),
    )
    base_rate = (return_count + 1) / (training_count + 2)
    is_holdout = F.col("label").isNull()
    if return_count in (0, training_count):
        return completed_orders.filter(is_holdout).select(
            "order_id", "returned", F.lit(base_rate).alias("risk")
        )

    order_features = materialize(
        _add_customer_return_history(completed_orders, base_rate)
        .join(
            _build_line_features(completed_orders, items, products, base_rate),
            "order_id",
            "left",
        )
        .join(_build_payment_features(payments), "order_id", "left")
        .withColumn(
            "log_amount", F.log1p(F.greatest("order_amount", "line_total", F.lit(0)))
        )
        .drop("customer_id", "order_amount", "line_total")
    )
    features = [
        F.coalesce(name, F.lit(0.0))
        for name in order_features.drop("order_id", "returned", "label").columns
    ]
    training_data = order_features.filter(~is_holdout).select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(training_data)
    log_odds = sum(
        (feature * float(coef) for feature, coef in zip(features, model.coefficients)),
        F.lit(model.intercept),
    )
    return order_features.filter(is_holdout).select(
        "order_id", "returned", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )


def _log_lift(return_count: Column, order_count: Column, base_rate: float) -> Column:
    """Compute the log ratio of a group's smoothed return rate to ``base_rate``; 0 if the group has no orders."""
    return F.log(
        (return_count / base_rate + _PRIOR_ORDERS) / (order_count + _PRIOR_ORDERS)
    )


def _add_customer_return_history(
    completed_orders: DataFrame, base_rate: float
) -> DataFrame:
    """Add the customer's return-rate log lift over training orders, excluding the current order to avoid target leakage."""
    customer_stats = completed_orders.groupBy("customer_id").agg(
        F.sum("label").alias("returns"), F.count("label").alias("known")
    )
    own_return_count = F.coalesce("label", F.lit(0))
    own_order_count = F.col("label").isNotNull().cast("int")
    lift = _log_lift(
        F.col("returns") - own_return_count, F.col("known") - own_order_count, base_rate
    )
    return skew_join(completed_orders, customer_stats, ["customer_id"]).select(
        *completed_orders.columns, lift.alias("customer_lift")
    )


def _build_line_features(
    completed_orders: DataFrame, items: DataFrame, products: DataFrame, base_rate: float
) -> DataFrame:
    """Compute each order's size, value and category return-rate lift. Only training orders have a label."""
    lines = skew_join(
        items, completed_orders.select("order_id", "label").dropna(), ["order_id"]
    )
    order_categories = materialize(
        skew_join(
            lines,
            products.select("product_id", F.lower("category").alias("category")),
            ["product_id"],
        )
        .groupBy("order_id", "label", "category")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("quantity") * F.col("item_price").cast("double")).alias(
                "value"
            ),
        )
    )
    category_lifts = order_categories.groupBy("category").agg(
        _log_lift(F.sum("label"), F.count("label"), base_rate).alias("lift")
    )

    def compute_weighted_lift(weight_col: str) -> Column:
        return F.try_divide(
            F.sum(F.col("lift") * F.col(weight_col)), F.sum(weight_col)
        ).alias(f"lift_by_{weight_col}")

    return (
        skew_join(order_categories, category_lifts, ["category"])
        .groupBy("order_id")
        .agg(
            compute_weighted_lift("lines"),
            compute_weighted_lift("value"),
            F.log(F.sum("lines")).alias("log_lines"),
            F.sum("value").alias("line_total"),
        )
    )


def _build_payment_features(payments: DataFrame) -> DataFrame:
    method_flags = (
        F.max((F.lower("method") == method.lower()).cast("double")).alias(f"method_{i}")
        for i, method in enumerate(PAYMENT_METHODS)
    )
    return payments.groupBy("order_id").agg(*method_flags)
