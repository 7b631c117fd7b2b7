"""Store a fitted model's arrays as a small Parquet table on any file system Spark supports."""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write a new table with one row per array, in `.npy` format. Fails if the path exists."""
    rows = [(name, _serialize_array(values)) for name, values in arrays.items()]
    spark.createDataFrame(rows, "name string, npy binary").coalesce(1).write.parquet(
        path
    )


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays keyed by name. Pickle is disabled so an untrusted table cannot run code."""
    rows = spark.read.parquet(path).select("name", "npy").collect()
    return {name: np.load(io.BytesIO(npy), allow_pickle=False) for name, npy in rows}


def _serialize_array(values: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
