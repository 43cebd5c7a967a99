"""Predict which listeners will be active in the coming week."""

from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    unix_micros,
    var_pop,
    when,
)

from playledger.functions.times import DAY, WEEK, as_utc
from playledger.operators.facts import is_played_before, filter_valid_timestamps
from playledger.sources.scratch import materialize

# Number of weeks before the cutoff to train on. Each week's features use only earlier history.
TRAINING_WEEKS = 3
REGULARISATION = 0.01


class Forecast(NamedTuple):
    """The ``predictions``, with ``quality`` metrics for the model and two simple baselines."""

    predictions: DataFrame
    quality: dict[str, float | None]


def weekly_snapshots(
    facts: DataFrame, cutoff: datetime, weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Build listener snapshots at ``cutoff`` and at each of the ``weeks`` whole weeks before it.

    ``weeks_back`` is the offset from the cutoff. ``features`` use only plays before the snapshot;
    ``returned`` indicates whether the listener played anything in the seven days after it.
    """
    cutoff = as_utc(cutoff)

    def days_after_cutoff(ts_col: str) -> Column:
        return (unix_micros(ts_col) - unix_micros(lit(cutoff))) / (
            DAY.total_seconds() * 1e6
        )

    daily = (
        filter_valid_timestamps(facts.where(is_played_before(cutoff + WEEK)))
        .groupBy("listener_id", floor(days_after_cutoff("played_ts")).alias("day"))
        .agg(count("*").alias("plays"), F.max("played_ts").alias("last_ts"))
        .withColumn("weeks_back", explode(sequence(lit(0), lit(weeks))))
    )
    offset_days = col("weeks_back") * WEEK.days
    day = col("day") + offset_days
    is_past = day < 0
    in_last_week = day.between(-7, -1)
    in_week_before = day.between(-14, -8)
    snapshots = daily.groupBy("listener_id", "weeks_back").agg(
        F.sum(when(is_past, col("plays"))).alias("past_plays"),
        F.max(when(is_past, col("last_ts"))).alias("last_ts"),
        bool_or(day.between(0, 6)).alias("returned"),
        count_if(is_past).alias("active_days"),
        count_if(in_last_week).alias("active_last_week"),
        count_if(in_week_before).alias("active_week_before"),
        (-F.min(day)).alias("days_known"),
    )
    days_since_last_play = -(days_after_cutoff("last_ts") + offset_days)
    active_day_ratio = col("active_days") / col("days_known")
    features = array(
        log1p(days_since_last_play),
        log1p(days_since_last_play * active_day_ratio),
        active_day_ratio,
        log1p("active_last_week"),
        log1p("active_week_before"),
        log1p(col("past_plays") / col("days_known")),
    )
    return snapshots.where(col("active_days") > 0).select(
        "listener_id",
        "weeks_back",
        "past_plays",
        "last_ts",
        "returned",
        features.alias("features"),
    )


def predict_listener_return(
    facts: DataFrame, cutoff: datetime, training_weeks: int = TRAINING_WEEKS
) -> Forecast:
    """Predict each known listener's ``probability`` of a play in the week starting at ``cutoff``.

    Fits a logistic regression on ``training_weeks`` weekly snapshots, whose labels all come from
    before the cutoff. Later plays are used only for ``returned`` and the evaluation metrics.
    """
    snapshots = materialize(weekly_snapshots(facts, cutoff, training_weeks))
    training = snapshots.where(col("weeks_back") > 0).withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("returned").cast("double"),
        }
    )
    current = snapshots.where(col("weeks_back") == 0)

    num_examples, num_positives = training.agg(count("*"), count_if("returned")).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=REGULARISATION, maxIter=30, tol=1e-4).fit(
            training
        )
        # Score with column expressions: the model references the session, which cannot always be
        # serialized for tasks.
        terms = (
            col("features")[i] * weight for i, weight in enumerate(model.coefficients)
        )
        scored = current.withColumn(
            "probability", 1 / (1 + exp(-model.intercept - sum(terms)))
        )
    else:
        # A classifier needs both classes; fall back to the smoothed base rate.
        scored = current.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    predictions = materialize(
        scored.select("listener_id", "past_plays", "last_ts", "returned", "probability")
    )
    return Forecast(predictions, forecast_quality(predictions))


def forecast_quality(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and mean squared error for the model and its baselines.

    The AUC baseline ranks by last play time; the error baseline always predicts the observed return
    rate. AUC is ``None`` unless both classes are present.
    """
    labelled = predictions.withColumn("label", col("returned").cast("double"))
    squared_error = (col("probability") - col("label")) ** 2
    mse, variance = labelled.agg(avg(squared_error), var_pop("label")).first()

    def compute_auc(score_col: str) -> float | None:
        scored = labelled.withColumn("rawPrediction", col(score_col).cast("double"))
        return (
            BinaryClassificationEvaluator(numBins=0).evaluate(scored)
            if variance
            else None
        )

    return {
        "auc": compute_auc("probability"),
        "baseline_auc": compute_auc("last_ts"),
        "mean_squared_error": mse,
        "baseline_mean_squared_error": variance,
    }
