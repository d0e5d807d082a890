"""Vector arithmetic on ``ARRAY<FLOAT|DOUBLE>`` columns, kept in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product in double precision, summed left to right.

    Factors are stored as floats; each product is taken in double so scores do
    not depend on float rounding.
    """
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot_const(a: Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with a fixed weight vector."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return dot(a, w)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def format_score(score: Column, decimals: int = 4) -> Column:
    """A score rounded half away from zero, with exactly ``decimals`` digits.

    Goes through DECIMAL so the text never uses exponent notation.
    """
    return F.round(score, decimals).cast(f"decimal(38,{decimals})").cast("string")
