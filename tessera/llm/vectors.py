"""Reading columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(real & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of 64-bit numbers."""
    components = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return components.reshape(len(vectors), -1) if len(vectors) else components.reshape(0, 0)


def usable(vectors: DataFrame, vector: str = "embedding", id: str = "vec_id") -> DataFrame:
    """The rows with finite vectors as long as that of the row with the smallest id."""
    good = vectors.where(finite(F.col(vector)))
    first = good.select(F.min_by(F.size(vector), F.struct(F.col(id).isNull(), id, F.size(vector)))).first()[0]
    return good.where(F.size(vector) == (first or 0))
