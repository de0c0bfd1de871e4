"""Jobs that train a model and write its predictions and evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from filinglake.learning.losses import predict_losses, evaluate_predictions
from filinglake.learning.sectors import holdout_accuracy, impute_sectors
from filinglake.sources import tables
from filinglake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def rebuild_sector_predictions(
    warehouse: Warehouse, num: DataFrame, sub: DataFrame
) -> DataFrame:
    """Impute missing company sectors and write the predictions and holdout accuracy."""
    predictions_df = warehouse.rebuild(
        tables.SECTOR_PREDICTIONS, impute_sectors(num, sub)
    )
    report_df = warehouse.rebuild(
        tables.SECTOR_MODEL_REPORT, holdout_accuracy(predictions_df)
    )
    logger.info("Sector model: %s", report_df.first().asDict())
    return predictions_df


def rebuild_loss_predictions(
    warehouse: Warehouse, num: DataFrame, sub: DataFrame, cutoff: date
) -> DataFrame:
    """Write loss probabilities and evaluation metrics for reports filed on or after ``cutoff``."""
    predictions_df = warehouse.rebuild(
        tables.LOSS_PREDICTIONS, predict_losses(num, sub, cutoff)
    )
    report_df = warehouse.rebuild(
        tables.LOSS_MODEL_REPORT, evaluate_predictions(predictions_df)
    )
    logger.info("Loss model: %s", report_df.first().asDict())
    return predictions_df
