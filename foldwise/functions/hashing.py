"""Portable seeded hashing.

Every random choice in the library (fold assignment, sampling, permutations,
bootstrap weights, noise) is drawn from a hash of ``(seed, key)`` instead of
``rand(seed)``: the value depends only on the row's key and the seed, never on
partitioning, file order or the number of executors, so reruns on a cluster
reproduce exactly.

The hash is the first 15 hex digits (60 bits) of ``md5("<seed>:<key>")`` read
as a non-negative bigint. DuckDB computes the same value with
``('0x' || substr(md5(s), 1, 15))::BIGINT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SCALE = float(1 << HASH_BITS)


def _key(*cols) -> Column:
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit("␀")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("␟", *parts)


def seeded_hash(seed, *cols) -> Column:
    """60-bit non-negative hash of the key columns under ``seed``."""
    text = F.concat(F.lit(f"{seed}:"), _key(*cols))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def unit_uniform(seed, *cols) -> Column:
    """Uniform value in [0, 1) derived from :func:`seeded_hash`."""
    return seeded_hash(seed, *cols).cast("double") / F.lit(HASH_SCALE)


def standard_normal(seed, *cols) -> Column:
    """Standard normal draw by Box-Muller from two independent hashes."""
    u1 = (seeded_hash(f"{seed}/a", *cols).cast("double") + F.lit(1.0)) / F.lit(HASH_SCALE + 1.0)
    u2 = unit_uniform(f"{seed}/b", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def hash_sql(seed, key_sql: str) -> str:
    """DuckDB expression equal to :func:`seeded_hash` for a single key expression."""
    return f"('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 15))::BIGINT"
