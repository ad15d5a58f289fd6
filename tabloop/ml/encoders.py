"""Dense text or image vectors as model features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def l2_normalize(col: str):
    norm = F.sqrt(F.aggregate(F.col(col), F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(F.col(col), lambda x: x / norm)).otherwise(F.col(col))


def embedding_features(df: DataFrame, vector: str, extra: list[str] | None = None, out: str = "features",
                       encoder: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None,
                       text: str | None = None, dim: int | None = None, batch_size: int = 64) -> DataFrame:
    """Unit-length vectors with numeric columns appended, as an ML vector.

    With ``encoder`` (a factory returning a batch function, loaded once per
    executor) the vectors are computed from ``text`` in Arrow batches by
    ``predict_batch_udf``; otherwise ``vector`` holds stored vectors.
    """
    if encoder is not None:
        udf = predict_batch_udf(encoder, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                                input_tensor_shapes=None)
        df = df.withColumn(vector, udf(F.col(text)))
    normed = l2_normalize(vector)
    parts = [F.transform(normed, lambda x: x.cast("double"))]
    if extra:
        parts.append(F.array(*[F.col(c).cast("double") for c in extra]))
    return df.withColumn(out, array_to_vector(F.concat(*parts) if len(parts) > 1 else parts[0]))
