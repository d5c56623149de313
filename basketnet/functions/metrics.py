"""Association-rule arithmetic shared by every rule operator.

For a rule A -> B over N baskets, with f counting baskets:

    support    = f(AB) / N
    confidence = f(AB) / f(A)
    lift       = N * f(AB) / (f(A) * f(B))
    conviction = (1 - f(B) / N) / (1 - confidence), NULL when confidence is 1

Counts are cast to double before any product, and this order of operations is
kept everywhere, because the confidence and lift minimums are strict.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_count(min_support: float | Column, n: str | Column) -> Column:
    """Smallest basket count meeting a support fraction: ceil of the double product."""
    s = min_support if isinstance(min_support, Column) else F.lit(float(min_support))
    c = F.col(n) if isinstance(n, str) else n
    return F.ceil(s.cast("double") * c.cast("double")).cast("long")


def support(pair: str, n: str) -> Column:
    return F.col(pair).cast("double") / F.col(n).cast("double")


def confidence(pair: str, lhs: str) -> Column:
    return F.col(pair).cast("double") / F.col(lhs).cast("double")


def lift(pair: str, lhs: str, rhs: str, n: str) -> Column:
    return (F.col(n).cast("double") * F.col(pair).cast("double")) / (
        F.col(lhs).cast("double") * F.col(rhs).cast("double")
    )


def conviction(rhs: str, n: str, conf: Column) -> Column:
    return F.when(
        conf < F.lit(1.0),
        (F.lit(1.0) - F.col(rhs).cast("double") / F.col(n).cast("double")) / (F.lit(1.0) - conf),
    )
