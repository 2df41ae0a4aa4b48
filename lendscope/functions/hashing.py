"""Seeded integer hash used for every sample, split and fold.

The hash is plain 64-bit integer arithmetic modulo the prime 2^31 - 1, so it
gives the same value in any engine and on any partitioning: a split drawn
on a cluster is the split drawn on a laptop. Values lie in [0, 2^31 - 1);
ties are possible and are always broken by the key itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODULUS = 2147483647
HASH_BITS = 31


def seed_offset(seed: int) -> int:
    return (seed * 7919 + 17) % MODULUS


def seeded_hash(key, seed: int) -> Column:
    """Hash of a non-negative or negative integer key, in [0, 2^31 - 1)."""
    k = F.col(key) if isinstance(key, str) else key
    p = F.lit(MODULUS).cast("bigint")
    x0 = ((k.cast("bigint") % p) + p) % p
    x1 = (x0 * F.lit(1103515245) % p + F.lit(seed_offset(seed))) % p
    x2 = (x1 * x1 + F.lit(12345)) % p
    return ((x2 * F.lit(16807) + x1) % p).cast("bigint")


def seeded_hash_sql(key_sql: str, seed: int) -> str:
    """The same hash as a SQL expression, for checking in another engine."""
    p = MODULUS
    x0 = f"((CAST(({key_sql}) AS BIGINT) % {p}) + {p}) % {p}"
    x1 = f"(({x0}) * 1103515245 % {p} + {seed_offset(seed)}) % {p}"
    x2 = f"(({x1}) * ({x1}) + 12345) % {p}"
    return f"((({x2}) * 16807 + ({x1})) % {p})"


def hash_bucket(hash_col: Column, bits: int = 10) -> Column:
    """Top ``bits`` bits of the hash: a bucket that rises with the hash."""
    return F.shiftright(hash_col, HASH_BITS - bits)
