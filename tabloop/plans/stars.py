"""Temperature of stars from radius, luminosity and colour, by a feed-forward network."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.ml.models import log_run
from tabloop.ml.network import fit_network
from tabloop.operators.sampling import stratified_split
from tabloop.session import shared_path

log = logging.getLogger(__name__)

# Spellings of star colours, in lower case without spaces at the ends, and the name each one gets.
COLOURS = {
    "red": "red", "reddish": "red", "orange-red": "red", "red-orange": "red",
    "pale yellow orange": "orange", "orange": "orange",
    "yellowish": "yellow", "pale yellow": "yellow", "yellow": "yellow",
    "yellow-white": "white_yellow", "white-yellow": "white_yellow", "yellowish white": "white_yellow",
    "white": "white", "whitish": "white",
    "blue-white": "blue_white", "blue white": "blue_white",
    "blue": "blue",
}


def star_colour(raw: Column) -> Column:
    """The colour's common name; an unknown spelling stays, trimmed and in lower case."""
    cleaned = F.lower(F.trim(raw))
    names = F.create_map(*(F.lit(part) for pair in COLOURS.items() for part in pair))
    return F.coalesce(F.try_element_at(names, cleaned), cleaned)


def star_temperatures(stars: DataFrame, seed: int = 42) -> tuple[DataFrame, dict]:
    """(star_id, star_color, temperature, predicted, absolute_error) of the rows with ``is_test``, and the test scores.

    ``stars`` has star_id, raw_color, temperature, radius, luminosity and is_test. Radius and luminosity span many orders
    of magnitude, so the network sees their logarithms. Scaling and the list of colours come from training rows only; a
    fifth of these choose the epoch. A missing number counts as the training mean, an unseen colour as none.
    """
    rows = stars.select("star_id", star_colour(F.col("raw_color")).alias("star_color"), "temperature", "is_test",
                        *(F.log10(F.when(F.col(name) > 0, F.col(name))).alias(name) for name in ("radius", "luminosity")))
    train = stratified_split(rows.where("not is_test and temperature is not null"), "star_id", None, test_size=0.2, seed=seed, test="valid").persist()
    fit = train.where("split = 'train'")
    numbers = ["radius", "luminosity", "temperature"]
    figures = fit.agg(*(F.avg(name).alias(f"mean_{name}") for name in numbers), *(F.stddev_pop(name).alias(f"std_{name}") for name in numbers)).first()
    colours = sorted(row[0] for row in fit.select("star_color").where("star_color is not null").distinct().collect())  # a short list of names

    def scaled(name: str) -> Column:
        return (F.col(name) - figures[f"mean_{name}"]) / (figures[f"std_{name}"] or 1.0)

    def prepared(frame: DataFrame) -> DataFrame:
        features = F.array(*(F.coalesce(scaled(name), F.lit(0.0)) for name in numbers[:2]),
                           *(F.coalesce((F.col("star_color") == colour).cast("double"), F.lit(0.0)) for colour in colours))
        return frame.withColumn("features", features).withColumn("label", scaled("temperature"))

    network, history = fit_network(prepared(fit), prepared(train.where("split = 'valid'")), seed=seed)
    predicted = network.predict(F.col("features")) * (figures["std_temperature"] or 1.0) + figures["mean_temperature"]
    tested = prepared(rows.where("is_test")).select("star_id", "star_color", "temperature", predicted.alias("predicted"))
    tested = tested.withColumn("absolute_error", F.abs(F.col("predicted") - F.col("temperature")))
    squares = F.sum(F.pow("absolute_error", F.lit(2)))
    mae, rmse, r2 = tested.agg(F.avg("absolute_error"), F.sqrt(F.avg(F.pow("absolute_error", F.lit(2)))),
                               1 - squares / F.nullif(F.count("temperature") * F.var_pop("temperature"), F.lit(0.0))).first()
    train.unpersist()
    return tested, {"test_mae": mae, "test_rmse": rmse, "test_r2": r2, "epochs": len(history), "validation_rmse": min(history)}


def star_temperature_report(stars: DataFrame, seed: int = 42) -> DataFrame:
    """Predictions for the test stars; MAE, RMSE and R2 go to the run log."""
    tested, metrics = star_temperatures(stars, seed)
    log_run(stars.sparkSession, shared_path(stars.sparkSession, "runs", "star_temperature"), {"seed": seed}, metrics)
    log.info("star temperature network: %s", metrics)
    return tested
