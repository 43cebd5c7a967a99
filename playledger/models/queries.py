"""Entry points that train each model on a dataset directory, given ``(spark, sf_dir)``.

Metrics on held-out plays are logged and attached as metadata to the model's prediction column.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from playledger.models import recommendations, returns, segments
from playledger.sources.dataset import Dataset
from playledger.sources.scratch import ScratchFolder

logger = logging.getLogger(__name__)

# Plays at or after this timestamp are held out for model evaluation.
DEFAULT_CUTOFF = datetime(2024, 12, 16, tzinfo=UTC)


def recommend_artists(
    spark: SparkSession, sf_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five unheard artists to each listener and log the hits on held-out plays."""
    dataset = Dataset(spark, sf_dir)
    recommended, metrics = recommendations.recommend_artists(
        dataset.facts(), dataset.tracks(), cutoff
    )
    logger.info("Artist suggestions: %s", metrics)
    return recommended.withMetadata("score", metrics)


def listener_habit_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster listeners into four segments by their hourly listening profiles."""
    return segments.habit_clusters(
        Dataset(spark, sf_dir).facts(), ScratchFolder(spark).path
    )


def predict_listener_return(
    spark: SparkSession,
    sf_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    training_weeks: int = returns.TRAINING_WEEKS,
) -> DataFrame:
    """Predict each listener's probability of a play in the coming week and log the metrics."""
    facts = Dataset(spark, sf_dir).facts()
    predictions, metrics = returns.predict_listener_return(
        facts, cutoff, training_weeks
    )
    logger.info("Return forecast: %s", metrics)
    return predictions.withMetadata("probability", metrics)
