"""Pipeline stages with semantics Spark's built-ins lack.

- ``RobustMinMaxScaler``: robust scaling with exact interpolated quartiles
  (Spark's RobustScaler is approximate), then min-max scaling that maps a
  constant column to 0 (Spark's gives 0.5), then clipping to [0, 1].
- ``ColumnFill``: sentinel fill of nulls, as a stage so scoring repeats it.
- ``FunctionStage``: wraps a DataFrame -> DataFrame function of the user's.

Fitted state is kept in JSON params, so the stages save and load with a
``PipelineModel``. Fitting collects only a few numbers per column.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.operators.quantiles import quantiles


class _RobustParams(HasInputCols, HasOutputCols):
    fitFilter = Param(Params._dummy(), "fitFilter", "SQL condition selecting the fit rows ('' = all)",
                      typeConverter=TypeConverters.toString)
    clip = Param(Params._dummy(), "clip", "clip the result to [0, 1]", typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(fitFilter="", clip=True)


class RobustMinMaxScaler(Estimator, _RobustParams, DefaultParamsReadable, DefaultParamsWritable):
    """r = (x - median) / IQR (IQR 1 when zero), then s = (r - min r) / (max r - min r),
    0 when max = min, clipped to [0, 1]. Statistics come from the fit rows only."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, fitFilter="", clip=True):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "RobustMinMaxModel":
        cols = self.getInputCols()
        rows = df.filter(self.getOrDefault("fitFilter")) if self.getOrDefault("fitFilter") else df
        long = rows.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "_col", "_v")
        quarts = {r["_col"]: (r.q0, r.q1, r.q2) for r in quantiles(long, "_v", [0.25, 0.5, 0.75], ["_col"]).collect()}
        ends = {r["_col"]: (r.lo, r.hi) for r in long.groupBy("_col").agg(F.min("_v").alias("lo"),
                                                                        F.max("_v").alias("hi")).collect()}
        stats = {}
        for c in cols:
            q1, med, q3 = quarts.get(c, (None, None, None))
            lo, hi = ends.get(c, (None, None))
            stats[c] = {"q1": q1, "median": med, "q3": q3, "min": lo, "max": hi}
        model = RobustMinMaxModel(inputCols=cols, outputCols=self.getOutputCols(), clip=self.getOrDefault("clip"),
                                  stats=json.dumps(stats))
        return model


class RobustMinMaxModel(Model, _RobustParams, DefaultParamsReadable, DefaultParamsWritable):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, clip=True, stats="{}", fitFilter=""):
        super().__init__()
        self._set(**self._input_kwargs)

    def expressions(self) -> dict:
        stats = json.loads(self.getOrDefault("stats"))
        out = {}
        for c, o in zip(self.getInputCols(), self.getOutputCols()):
            s = stats[c]
            if s["median"] is None:
                out[o] = F.lit(None).cast("double")
                continue
            iqr = (s["q3"] - s["q1"]) or 1.0
            lo, hi = (s["min"] - s["median"]) / iqr, (s["max"] - s["median"]) / iqr
            r = (F.col(c).cast("double") - s["median"]) / iqr
            scaled = F.lit(0.0) if hi == lo else (r - lo) / (hi - lo)
            if self.getOrDefault("clip"):
                scaled = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
            out[o] = F.when(F.col(c).isNotNull(), scaled)
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


class ColumnFill(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replace nulls of the input columns by a constant."""
    value = Param(Params._dummy(), "value", "fill value", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, value=-1.0):
        super().__init__()
        self._setDefault(value=-1.0)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        v = self.getOrDefault("value")
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                               for c in self.getInputCols()})


class FunctionStage(Transformer):
    """A user's DataFrame -> DataFrame function inside a pipeline (not persisted)."""

    def __init__(self, fn):
        super().__init__()
        self.fn = fn

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.fn(df)
