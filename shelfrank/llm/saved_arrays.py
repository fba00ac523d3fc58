"""Persist fitted models as named NumPy arrays. Pickle is not used, so loading a model cannot execute code."""

import io
from contextlib import closing

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from shelfrank.errors import SettingError
from shelfrank.sources.files import create_file_atomic, exists, get_fs_and_path


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Atomically write the arrays to a new ``.npz`` file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    create_file_atomic(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict:
    """Load arrays written by :func:`save_arrays`. Zero-dimensional arrays are returned as Python scalars."""
    if not exists(spark, path):
        raise SettingError(f"no model is saved at {path}")
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream, np.load(
        io.BytesIO(stream.readAllBytes())
    ) as arrays:
        return {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
