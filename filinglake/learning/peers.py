"""Find similar companies by size, leverage, turnover and profitability."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log10, stddev_pop, struct

from filinglake.analytics.filings import get_distinct_filings
from filinglake.analytics.fundamentals import ANNUAL_FORM, with_key_metrics
from filinglake.functions.arithmetic import ratio
from filinglake.functions.figures import all_not_null
from filinglake.operators.neighbours import find_nearest_neighbours
from filinglake.scratch import materialize

ASSET_SCALED_METRICS = ("liabilities", "revenues", "net_income")
DIMENSIONS = 1 + len(ASSET_SCALED_METRICS)


def build_company_profiles(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Build each company's feature vector (``point``) from its latest complete annual report.

    The features are log10 of assets, followed by liabilities, revenues and net income, each
    divided by assets. A report is complete if it has all four metrics and positive assets.
    """
    annual = sub.filter((F.col("form") == ANNUAL_FORM) & all_not_null("cik", "period"))
    reports = get_distinct_filings(annual, "cik", "form", "period")
    point = array(
        log10("assets"), *(ratio(name, "assets") for name in ASSET_SCALED_METRICS)
    )
    return (
        with_key_metrics(reports, num, "assets", *ASSET_SCALED_METRICS)
        .filter((F.col("assets") > 0) & all_not_null(*ASSET_SCALED_METRICS))
        .groupBy("cik")
        .agg(F.max(struct("period", "adsh", point.alias("point"))).alias("latest"))
        .select("cik", "latest.adsh", "latest.point")
    )


def nearest_peers(num: DataFrame, sub: DataFrame, k: int = 5) -> DataFrame:
    """Return each company's exact ``k`` nearest neighbours, using unscaled profiles."""
    points = build_company_profiles(num, sub).withColumnRenamed("cik", "id")
    peers = find_nearest_neighbours(points, DIMENSIONS, k)
    return peers.toDF("cik", "peer_rank", "peer_cik", "distance")


def peer_clusters(
    num: DataFrame, sub: DataFrame, k: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each company a ``cluster_id`` by running k-means on standardized profiles."""
    profiles = materialize(build_company_profiles(num, sub), "profiles")
    feature_cols = [F.col("point")[i] for i in range(DIMENSIONS)]
    stats = profiles.agg(
        *(array(avg(col), stddev_pop(col)) for col in feature_cols)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.select("cik", "adsh", lit(0).alias("cluster_id"))

    scaled = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, stats, strict=True)
    ]
    features = profiles.select(
        "cik", "adsh", array_to_vector(array(*scaled)).alias("features")
    )

    # The default solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=k, seed=seed, maxIter=60, tol=1e-3, solver="row", predictionCol="cluster_id"
    )
    return kmeans.fit(features).transform(features).drop("features")
