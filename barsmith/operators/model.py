"""Boosted-tree direction model with early stopping on validation log-loss.

Boosting goes on while a lower validation log-loss appears within ``patience`` rounds; the
trees up to the lowest loss are kept.  No round is fitted twice.  The same seed and input give
the same model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.config import MODEL, ModelParams
from barsmith.operators.boosting import BoostedTrees, boost
from barsmith.operators.features import FEATURES


@dataclass
class FittedDirectionModel:
    model: BoostedTrees
    rounds: int
    validation_losses: list[float]


def choose_rounds(losses: list[float], patience: int) -> tuple[int, bool]:
    """Rounds kept and whether the patience rule settled within ``losses``.

    Boosting stops once ``patience`` rounds pass without a lower loss; the
    kept model is the one with the lowest loss up to there.
    """
    best, best_round, since = float("inf"), 1, 0
    for k, loss in enumerate(losses, start=1):
        if loss < best:
            best, best_round, since = loss, k, 0
        else:
            since += 1
            if since >= patience:
                return best_round, True
    return best_round, False


def fit_direction_model(split_features: DataFrame,
                        params: ModelParams = MODEL) -> FittedDirectionModel:
    """Fit on 'train' rows; pick the number of rounds on 'validation' rows.

    Without validation rows the model has 2 x patience rounds, at most ``max_rounds``.
    """
    data = split_features.select("symbol", "trade_date", "split", "label", *FEATURES)
    unchecked = min(params.max_rounds, 2 * params.patience)

    def enough(losses: list[float]) -> bool:
        if losses and losses[0] != losses[0]:
            return len(losses) >= unchecked
        return choose_rounds(losses, params.patience)[1]

    model, losses = boost(data, FEATURES, params, enough)
    if losses[0] != losses[0]:
        rounds, losses = unchecked, []
    else:
        rounds = choose_rounds(losses, params.patience)[0]
    return FittedDirectionModel(model.first(rounds), rounds, losses)


def save_model(fitted: FittedDirectionModel, path: str) -> None:
    text = SparkSession.active().createDataFrame([(fitted.model.to_json(),)], "model string")
    text.coalesce(1).write.mode("overwrite").parquet(path)


def load_model(path: str) -> BoostedTrees:
    return BoostedTrees.from_json(SparkSession.active().read.schema("model string").parquet(path).first().model)


def predict_direction(split_features: DataFrame, model: BoostedTrees) -> DataFrame:
    """Probability of an up day and the 0/1 call for validation and test rows."""
    rows = split_features.where(F.col("split").isin("validation", "test"))
    scored = rows.select("symbol", "trade_date", "split", "label", model.probability().alias("probability"))
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))


def training_summary(split_features: DataFrame, fitted: FittedDirectionModel) -> DataFrame:
    """One row: sizes, feature names, rounds kept and validation quality."""
    rows = split_features.where(F.col("split").isin("train", "validation"))
    scored = rows.select("split", "label", fitted.model.probability().alias("probability"))
    is_val = F.col("split") == "validation"
    p = F.least(F.greatest("probability", F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    correct = (F.col("label") == (F.col("probability") > 0.5).cast("int")).cast("double")
    return scored.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(is_val, 1)).alias("n_validation"),
        F.array(*[F.lit(f) for f in FEATURES]).alias("features"),
        F.lit(fitted.rounds).cast("int").alias("rounds"),
        F.avg(F.when(is_val, loss)).alias("validation_logloss"),
        F.avg(F.when(is_val, correct)).alias("validation_accuracy"))


def top_features(spark: SparkSession, model: BoostedTrees, k: int = 15) -> DataFrame:
    """The k most important features, rank 1 the least important of them."""
    rows = list(zip(model.names, model.importances.tolist(), strict=True))
    frame = spark.createDataFrame(rows, "feature string, importance double")
    top = frame.withColumn("_r", F.row_number().over(
        Window.orderBy(F.desc("importance"), F.asc("feature")))).where(F.col("_r") <= k)
    return top.select(
        (F.lit(k + 1) - F.col("_r")).cast("int").alias("rank"), "feature", "importance")
