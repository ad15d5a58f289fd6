"""Document quality by weak supervision.

Single filters ("too many symbols", "too many repeated lines") each know only part of the truth, and requiring all of
them to pass throws away good documents that one rule misjudges. Here every rule votes good or bad, or abstains.
Expectation-maximisation finds how reliable each rule is from how the rules agree over the whole corpus, without
labels, and a document's posterior probability of being good decides.

The corpus enters the estimation only as counts per vote pattern: at most 3 to the power of the number of rules,
whatever the number of documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabloop.llm.tables import checkpoint, read

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_caps", "n_marks", "n_symbol_runs")
SYMBOLS = "#*$%&|<>"
SYMBOL_RUN = re.compile(f"[{re.escape(SYMBOLS)}]+")
WHITE_SPACE = " \t\n\v\f\r"
STARTS = (0.6, 0.8, 0.95)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def measure(text: str | None) -> tuple[int, ...]:
    """The MEASURES of one text: words are runs of anything but ASCII white space; a null text has none."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    symbols = sum(map(text.count, SYMBOLS))
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), symbols, len(lines) - len(set(lines)),
            repeated_words(words), len(lines), sum(map(bytes.isupper, words)), text.count("!") + text.count("?"),
            len(SYMBOL_RUN.findall(text)) if symbols else 0)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three that occurs at least twice in the text, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[window] > 1 for window in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=list(MEASURES))


measures = _measures.asNondeterministic()  # else a filter on a measure is pushed below and measures every text again


@dataclass(frozen=True)
class Rule:
    """Votes bad where `bad` holds, else good where `good` holds, else abstains. Both take the measures."""

    name: str
    good: Callable[[Column], Column]
    bad: Callable[[Column], Column]


RULES = (
    Rule("length", lambda m: m.n_words >= 80, lambda m: m.n_words < 10),
    Rule("word_length", lambda m: (m.word_chars >= 3 * m.n_words) & (m.word_chars <= 9 * m.n_words),
         lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 14 * m.n_words)),
    Rule("symbols", lambda m: 50 * m.n_symbols <= m.n_words, lambda m: 4 * m.n_symbols > m.n_words),
    Rule("symbol_share", lambda m: 200 * m.n_symbols <= m.word_chars, lambda m: 20 * m.n_symbols > m.word_chars),
    Rule("symbol_words", lambda m: 50 * m.n_symbol_runs <= m.n_words, lambda m: 4 * m.n_symbol_runs > m.n_words),
    Rule("repeated_lines", lambda m: 5 * m.n_dup_lines <= m.n_lines, lambda m: 5 * m.n_dup_lines > 2 * m.n_lines),
    Rule("repeated_words", lambda m: 5 * m.n_repeat_words <= m.n_words, lambda m: 3 * m.n_repeat_words > m.n_words),
    Rule("capitals", lambda m: 10 * m.n_caps <= m.n_words, lambda m: 2 * m.n_caps > m.n_words),
    Rule("shouting", lambda m: 20 * m.n_marks <= m.n_words, lambda m: 2 * m.n_marks > m.n_words),
)


def base_failed(measured: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (measured.n_words < MIN_WORDS) | (100 * measured.n_repeat_words > MAX_REPEAT_PERCENT * measured.n_words)


def vote(rule: Rule, measured: Column) -> Column:
    """1 good, -1 bad, 0 abstains."""
    return F.when(rule.bad(measured), -1).when(rule.good(measured), 1).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """Log odds of good: `prior` plus `weights[rule][vote]` for each rule's vote (-1, 0, 1)."""

    prior: float
    weights: tuple[dict[int, float], ...]

    def log_odds(self, votes: Sequence[Column]) -> Column:
        total = F.lit(self.prior)
        for column, by_vote in zip(votes, self.weights, strict=True):
            total = total + F.when(column == 1, by_vote[1]).when(column == -1, by_vote[-1]).otherwise(by_vote[0])
        return total


def fit(patterns: dict[tuple[int, ...], int], iterations: int = 500, starts: Sequence[float] = STARTS) -> LabelModel:
    """Expectation-maximisation over counts of vote patterns, for votes that are independent given the true class.

    Every rule starts as right with a probability of `starts` when it votes. Some starts end where all documents are
    good, so the likeliest result of all starts counts. One pseudo-count per cell keeps estimates inside (0, 1). Without
    any document all weights are those of the first start.
    """
    n_rules = len(next(iter(patterns), ()))
    votes = np.array(list(patterns), np.int64).reshape(len(patterns), n_rules)
    counts = np.array(list(patterns.values()), np.float64)

    def class_logs(prior: float, table: np.ndarray) -> np.ndarray:
        return np.log([1 - prior, prior])[:, None] + sum(np.log(table[:, j, votes[:, j] + 1]) for j in range(n_rules))

    def run(start: float) -> tuple[float, float, np.ndarray]:
        prior = 0.8
        table = np.tile(np.array([[start, 0.5, 1 - start], [1 - start, 0.5, start]])[:, None, :], (1, n_rules, 1))
        for _ in range(iterations if counts.sum() else 0):
            logs = class_logs(prior, table)
            good = 1 / (1 + np.exp(logs[0] - logs[1]))
            share = np.stack([counts * (1 - good), counts * good])
            new = np.stack([[np.bincount(votes[:, j] + 1, side, 3) for j in range(n_rules)] for side in share]) + 1.0
            new /= new.sum(axis=2, keepdims=True)
            before, prior, table = table, float((share[1].sum() + 1) / (counts.sum() + 2)), new
            if np.abs(before - table).max() < 1e-9:
                break
        return float((counts * np.logaddexp(*class_logs(prior, table))).sum()), prior, table

    _, prior, table = max(map(run, starts), key=lambda found: found[0])
    weights = np.log(table[1]) - np.log(table[0])
    return LabelModel(float(np.log(prior / (1 - prior))), tuple({v: float(w[v + 1]) for v in (-1, 0, 1)} for w in weights))


def judge(measured: DataFrame, column: str = "quality", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Adds base_failed, probability and kept to the struct of measures in `column`.

    Rows and other columns stay as they are. Texts without words fail the base checks; equal texts get equal verdicts.
    """
    found = F.col(column)
    votes = [vote(rule, found) for rule in rules]
    counted = (measured.groupBy(base_failed(found).alias("failed"), *(v.alias(f"vote_{i}") for i, v in enumerate(votes)))
               .count().collect())  # at most 2 * 3 ** len(rules) rows
    model = fit({tuple(row)[1:-1]: row["count"] for row in counted if not row["failed"]} or {(0,) * len(rules): 0})
    good = 1 / (1 + F.exp(-model.log_odds(votes)))
    return (measured.withColumn(column, F.struct(f"{column}.*", base_failed(found).alias("base_failed"), good.alias("probability")))
            .withColumn(column, F.struct(f"{column}.*", (~found.base_failed & (found.probability >= 0.5)).alias("kept"))))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text passes, unchanged; a column named `quality__` must not exist."""
    return judge(docs.withColumn("quality__", measures(F.col(text))), "quality__").where("quality__.kept").drop("quality__")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, probability of good quality and verdict of every document."""
    measured = read(spark, folder, "documents").select("doc_id", measures(F.col("text")).alias("quality"))
    return judge(checkpoint(measured)).select(
        "doc_id", *(f"quality.{name}" for name in (*MEASURES[:5], "base_failed", "kept", "probability")))
