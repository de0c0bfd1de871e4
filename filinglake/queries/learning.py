"""Machine learning queries over the typed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filinglake.learning import anomalies, peers, tag_mapping
from filinglake.plans import predictions
from filinglake.sources.dataset import read_typed
from filinglake.sources.warehouse import Warehouse


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five nearest neighbors by size, leverage, turnover and profitability."""
    return peers.nearest_peers(*read_typed(spark, data_dir, "num", "sub"))


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into eight peer groups by size, leverage, turnover and profitability."""
    return peers.peer_clusters(*read_typed(spark, data_dir, "num", "sub"))


def sector_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the sector of companies without an industry code, using reported tags as features."""
    num, sub = read_typed(spark, data_dir, "num", "sub")
    return predictions.rebuild_sector_predictions(Warehouse.scratch(spark), num, sub)


def loss_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Train on reports filed before ``cutoff`` and predict net loss probability for the rest."""
    num, sub = read_typed(spark, data_dir, "num", "sub")
    return predictions.rebuild_loss_predictions(
        Warehouse.scratch(spark), num, sub, cutoff
    )


def custom_tag_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each custom tag to the closest standard tag so that companies can be compared."""
    return tag_mapping.map_custom_tags(*read_typed(spark, data_dir, "pre", "tag"))


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filing's anomaly score, with the main reason and a rank for review."""
    return anomalies.anomaly_scores(*read_typed(spark, data_dir, "num", "pre", "sub"))
