"""A feed-forward network for regression, trained where the rows are.

In every epoch each partition starts from the shared weights, takes small steps over its own rows, and returns its
weights; their average, weighted by rows, starts the next epoch. Only weights travel. The epoch with the lowest error on
the validation rows is kept, and training ends when that error stalls.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

ROWS_PER_PARTITION = 20_000
BATCH = 32


@dataclass
class Network:
    """Weights of all layers in one array; hidden layers cut off negative values, the last one is linear."""

    sizes: tuple[int, ...]
    weights: np.ndarray

    @classmethod
    def start(cls, sizes: tuple[int, ...], seed: int) -> Network:
        rng = np.random.default_rng(seed)
        layers = [np.vstack([rng.normal(0, np.sqrt(2 / a), (a, b)), np.zeros((1, b))]) for a, b in zip(sizes, sizes[1:])]
        return cls(sizes, np.concatenate([layer.ravel() for layer in layers]))

    def layers(self, flat: np.ndarray) -> list[np.ndarray]:
        """Views of ``flat`` as one matrix per layer, whose last row is the bias."""
        bounds = np.cumsum([0, *((a + 1) * b for a, b in zip(self.sizes, self.sizes[1:]))])
        return [flat[start:end].reshape(a + 1, b) for start, end, a, b in zip(bounds, bounds[1:], self.sizes, self.sizes[1:])]

    def forward(self, x: np.ndarray) -> list[np.ndarray]:
        values = [x]
        layers = self.layers(self.weights)
        for layer in layers:
            x = x @ layer[:-1] + layer[-1]
            x = x if layer is layers[-1] else np.maximum(x, 0)
            values.append(x)
        return values

    def gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Of half the mean squared error."""
        values, found = self.forward(x), np.empty_like(self.weights)
        error = (values[-1] - y[:, None]) / len(y)
        for layer, into, below in reversed(list(zip(self.layers(self.weights), self.layers(found), values))):
            into[:-1], into[-1] = below.T @ error, error.sum(axis=0)
            error = (error @ layer[:-1].T) * (below > 0)
        return found

    def train(self, x: np.ndarray, y: np.ndarray, rate: float, seed: int) -> None:
        """One pass over the rows in seeded order; each weight's step adapts to its recent gradients."""
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        order = np.random.default_rng(seed).permutation(len(y))
        for step, start in enumerate(range(0, len(order), BATCH), start=1):
            rows = order[start:start + BATCH]
            found = self.gradient(x[rows], y[rows])
            mean, square = 0.9 * mean + 0.1 * found, 0.99 * square + 0.01 * found ** 2
            self.weights = self.weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def predict(self, features: Column) -> Column:
        """Predictions for a column of feature arrays."""
        @F.pandas_udf(DoubleType())
        def of(rows: pd.Series) -> pd.Series:
            return pd.Series(self.forward(np.stack(rows))[-1][:, 0] if len(rows) else [], dtype="float64")

        return of(features)


def fit_network(train: DataFrame, valid: DataFrame, hidden: tuple[int, ...] = (32, 16), epochs: int = 60, patience: int = 10,
                rate: float = 0.005, seed: int = 42) -> tuple[Network, list[float]]:
    """The network of the best epoch and the validation RMSE of each epoch.

    ``train`` and ``valid`` have ``features`` (arrays of one length, scaled) and ``label`` (a double, scaled).
    """
    n_rows, width = train.agg(F.count("*"), F.max(F.size("features"))).first()
    if not n_rows:
        raise ValueError("no training rows")
    rows = train.select("features", "label").repartition(-(-n_rows // ROWS_PER_PARTITION)).persist()
    checks = valid.select("features", "label").persist()
    network = Network.start((width, *hidden, 1), seed)
    best, history = network, []
    for epoch in range(epochs):
        def run(parts: Iterator[pd.DataFrame], start: Network = network, epoch: int = epoch) -> Iterator[pd.DataFrame]:
            part = pd.concat([pd.DataFrame({"features": [], "label": []}), *parts])
            if len(part):
                own = Network(start.sizes, start.weights)
                own.train(np.stack(part["features"]), part["label"].to_numpy(float), rate / (1 + epoch / 10), seed + epoch)
                yield pd.DataFrame({"at": range(len(own.weights)), "total": own.weights * len(part)})

        found = rows.mapInPandas(run, "at int, total double").groupBy("at").agg(F.sum("total")).collect()  # one row per weight
        network = Network(network.sizes, np.array([total for _, total in sorted(found)]) / n_rows)
        error = checks.select(F.sqrt(F.avg(F.pow(network.predict(F.col("features")) - F.col("label"), 2)))).first()[0]
        history.append(float("inf") if error is None else error)
        if history[-1] == min(history):
            best = network
        if len(history) - history.index(min(history)) > patience:
            break
    rows.unpersist()
    checks.unpersist()
    return best, history
