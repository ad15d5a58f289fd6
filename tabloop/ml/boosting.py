"""How many rounds gradient-boosted trees need: the validation error after every round, with an early stop."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame


def stop_at(errors: list[float], patience: int) -> tuple[int, int]:
    """The best round (the earliest of equals) and the last round that is still judged, both counted from 1.

    Judging ends ``patience`` rounds after the best round so far, or with the errors.
    """
    best = 0
    for at, error in enumerate(errors):
        if error < errors[best]:
            best = at
        elif at - best >= patience:
            return best + 1, at + 1
    return best + 1, len(errors)


def boosting_curve(trees: GBTRegressor, train: DataFrame, valid: DataFrame, max_rounds: int = 100,
                   patience: int = 50) -> tuple[list[float], int]:
    """Mean absolute error on ``valid`` after each round up to the stop, and the best round.

    A fit cannot be paused, so it starts with twice ``patience`` rounds and is repeated with twice as many only while
    the error may still fall; with the same seed its first trees are the same ones. So no fit grows far beyond the stop.
    """
    rounds = min(max_rounds, 2 * patience)
    while True:
        model: GBTRegressionModel = trees.copy().setMaxIter(rounds).fit(train)
        errors = [float(e) for e in model.evaluateEachIteration(valid, "absolute")]
        best, last = stop_at(errors, patience)
        if last - best >= patience or rounds == max_rounds:
            return errors[:last], best
        rounds = min(max_rounds, 2 * rounds)
