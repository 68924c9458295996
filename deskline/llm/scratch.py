"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.session import stored

__all__ = ["ROW", "numbered", "stored"]

#: Column that tells rows apart, also where ids are missing or repeated.
ROW = "deskline_row"


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for each row in ``ROW``, stored so that every later read finds the same numbers."""
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
