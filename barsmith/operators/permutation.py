"""Which features the direction model needs on unseen days.

One feature's values are shuffled among all test rows while labels and the other features
stay; what the model then loses in accuracy is what that feature gives it.  Rows are
shuffled as bin numbers, a byte for each feature, which is all that the model reads.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.ranks import average_ranks
from barsmith.operators.boosting import NO_CUT, BoostedTrees, Trees, scores

# Tasks get these functions by value, so executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _placed(rows: DataFrame, salt: int) -> DataFrame:
    """Rows with ``place``: their position in an order by a hash of key and salt."""
    hashed = rows.withColumn("hash", F.xxhash64("symbol", "trade_date", F.lit(salt)))
    return average_ranks(hashed, "hash", out="place").drop("hash")


def correct_calls(trees: Trees) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts, for each batch, the right calls when one feature comes from the donor; feature -1: none."""
    features, cuts, _ = trees

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            own, donor = (np.frombuffer(b"".join(batch[name]), np.uint8).reshape(len(batch), -1).T.copy()
                          for name in ("own", "donor"))
            up = batch["label"].to_numpy() == 1
            added = list(scores(own, trees))
            score = sum(added, np.zeros(len(batch)))
            correct = [((score > 0) == up).sum()]
            for f in range(len(own)):
                using = np.flatnonzero(((features == f) & (cuts != NO_CUT)).any(axis=1))
                kept, own[f] = own[f].copy(), donor[f]
                changed = scores(own, tuple(x[using] for x in trees))
                shuffled = sum((new - added[t] for t, new in zip(using, changed, strict=True)), score)
                correct.append(((shuffled > 0) == up).sum())
                own[f] = kept
            yield pd.DataFrame({"number": np.arange(-1, len(own)), "n": len(batch), "correct": correct})

    return count


def permutation_importance(test_rows: DataFrame, model: BoostedTrees,
                           shuffles: int = 5) -> DataFrame:
    """One row for each feature: test rows, accuracy, mean accuracy lost by shuffling, and rank.

    ``test_rows`` are stored feature rows.  In every shuffle each row gets a donor, the row
    that has its place in another hashed order, so every value is used once and the same
    input gives the same rows.  There is no row without test rows.
    """
    rows = _placed(test_rows.select("symbol", "trade_date", "label", model.bins().alias("own")), 0).checkpoint()
    donors = None
    for shuffle in range(1, shuffles + 1):
        one = _placed(rows.select("symbol", "trade_date", F.col("own").alias("donor")), shuffle).select(
            "place", "donor")
        donors = one if donors is None else donors.unionByName(one)
    scored = (rows.join(donors, "place").select("label", "own", "donor")
              .mapInPandas(correct_calls(model.trees), "number int, n long, correct long")
              .groupBy("number").agg(F.sum("n").alias("n"), (F.sum("correct") / F.sum("n")).alias("accuracy"))
              .checkpoint())
    whole = scored.where("number = -1").select((F.col("n") / shuffles).cast("long").alias("n_test"),
                                               F.col("accuracy").alias("whole"))
    names = F.array(*(F.lit(name) for name in model.names))
    order = Window.orderBy(F.desc("accuracy_drop"), "feature")  # one row for each feature
    return (scored.where("number >= 0").join(F.broadcast(whole)).select(
                F.element_at(names, F.col("number") + 1).alias("feature"), "n_test",
                F.col("whole").alias("accuracy"), (F.col("whole") - F.col("accuracy")).alias("accuracy_drop"))
            .withColumn("rank", F.row_number().over(order).cast("int")))
