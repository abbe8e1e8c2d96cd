"""Vector algebra on ARRAY columns, as built-in expressions.

Factor vectors are short fixed-length arrays (rank 8 by default). When the rank is known
the expressions are unrolled into plain arithmetic on ``vec[i]`` so that they compile
inside whole-stage codegen; array lambdas (``aggregate``/``zip_with``) are interpreted
and several times slower. Every element is widened to DOUBLE before it is multiplied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank of the stored and fitted factor models.
DEFAULT_RANK = 8


def element(vec: Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array column, widened to DOUBLE."""
    return vec.getItem(i).cast("double")


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def dot(u: Column, v: Column, rank: int | None = DEFAULT_RANK) -> Column:
    """Dot product of two vectors in DOUBLE.

    With ``rank`` given the sum is unrolled; with ``rank=None`` it works for any length
    through ``aggregate(zip_with(...))``.
    """
    if rank is None:
        products = F.zip_with(u, v, lambda a, b: a.cast("double") * b.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return _sum([element(u, i) * element(v, i) for i in range(rank)])


def squared_norm(v: Column, rank: int | None = DEFAULT_RANK) -> Column:
    """Squared Euclidean length in DOUBLE."""
    return dot(v, v, rank)


def norm(v: Column, rank: int | None = DEFAULT_RANK) -> Column:
    """Euclidean length in DOUBLE."""
    return F.sqrt(squared_norm(v, rank))


def squared_distance(u: Column, v: Column, rank: int | None = DEFAULT_RANK) -> Column:
    """Squared Euclidean distance in DOUBLE."""
    if rank is None:
        diffs = F.zip_with(u, v, lambda a, b: a.cast("double") - b.cast("double"))
        return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x * x)
    return _sum([(element(u, i) - element(v, i)) * (element(u, i) - element(v, i)) for i in range(rank)])


def cosine(u: Column, v: Column, rank: int | None = DEFAULT_RANK) -> Column:
    """Cosine similarity in DOUBLE, NULL when either vector has length zero."""
    nu, nv = norm(u, rank), norm(v, rank)
    return F.when((nu > 0) & (nv > 0), dot(u, v, rank) / (nu * nv))


def to_double_array(v: Column, rank: int | None = DEFAULT_RANK) -> Column:
    """The vector as ARRAY<DOUBLE>."""
    if rank is None:
        return F.transform(v, lambda x: x.cast("double"))
    return F.array(*[element(v, i) for i in range(rank)])
