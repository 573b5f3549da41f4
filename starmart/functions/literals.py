"""Array literals for use in column expressions."""

import json

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F


def numbers(values: ArrayLike) -> Column:
    """Build a vector or matrix of doubles from one JSON literal; ``lit`` would make a JVM call per element."""
    array = np.asarray(values, dtype=float)
    return F.from_json(
        F.lit(json.dumps(array.tolist())),
        "array<" * array.ndim + "double" + ">" * array.ndim,
    )
