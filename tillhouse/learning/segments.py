"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import Period
from tillhouse.plans.sales import customer_totals
from tillhouse.plans.selection import in_date_range
from tillhouse.sources.scratch import materialize_measured

_RFM_FEATURES = ("recency_days", "orders", "revenue")
_DISPERSION_EPSILON = 1e-12


def customer_segments(
    lines: DataFrame, period: Period, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the customers with purchases in ``period`` into ``num_segments`` segments using k-means.

    Recency is measured as of the day after the period. The three features are log-transformed and standardised,
    so that neither their units nor a few very large customers dominate the clustering.
    """
    totals = customer_totals(lines.filter(in_date_range("order_date", period)))
    recency = F.datediff(F.lit(period.last), "last_order_date") + 1
    stats_expr = F.array(
        *(
            F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in _RFM_FEATURES
        )
    )
    customers, feature_stats = materialize_measured(
        totals.select(
            "customer_id", recency.alias("recency_days"), "orders", "revenue"
        ),
        stats_expr,
    )
    scaled_features = [
        (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(_RFM_FEATURES, feature_stats)
        if (stddev or 0) > _DISPERSION_EPSILON
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))
    customer_features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    ).fit(customer_features)
    return model.transform(customer_features).drop("features")
