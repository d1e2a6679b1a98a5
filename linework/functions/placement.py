"""Placement arithmetic of classic key/value batch jobs, as column expressions.

Consumers that expect output files laid out the way an older batch job laid
them out need the exact partition number that job computed in 32-bit
two's-complement Java arithmetic.  Spark's own hash placement differs, so
these expressions are fed to ``DataFrame.repartitionById``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2 ** 31)
TWO_POW_32 = 2 ** 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_int32(value: Column) -> Column:
    """A 64-bit value reduced to 32-bit two's complement (Java int overflow)."""
    return F.pmod(value.cast("long") - F.lit(INT_MIN), F.lit(TWO_POW_32)) + F.lit(INT_MIN)


def masked_hash_part(key: Column | str, n: int) -> Column:
    """``(key & 0x7FFFFFFF) % n`` for an int key: the hash placement of an
    int key whose hash code is the value itself."""
    return (_col(key).cast("long").bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(n)).cast("int")


def times127_part(key: Column | str, n: int) -> Column:
    """``|key * 127| % n`` in Java int arithmetic.

    ``Math.abs`` of the one product equal to ``Integer.MIN_VALUE`` stays
    negative and the original job failed on it; so does this expression.
    """
    product = wrap_int32(_col(key).cast("long") * F.lit(127))
    return F.when(
        product == F.lit(INT_MIN),
        F.raise_error(F.concat(F.lit("no partition for key "), _col(key).cast("string"))),
    ).otherwise((F.abs(product) % F.lit(n)).cast("int"))
