"""Deterministic pseudorandom numbers derived from a row's keys rather than its position.

Unlike `rand()`, they are stable across task retries and changes in input order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from odflow.sources.tables import create_small_df

_BITS = 52


def uniform_draw(*keys: Column) -> Column:
    """Return a uniform value in (0, 1) from a fast, non-cryptographic hash of `keys`."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 64 - _BITS) + 0.5) / 2**_BITS


def conceal_secret(spark: SparkSession, secret: str) -> Column:
    """Return the hashed `secret` as a scalar subquery, keeping it out of plans and event logs."""
    if not secret:
        raise ValueError("a secret cannot be empty")
    key = hashlib.sha256(secret.encode()).hexdigest()
    return create_small_df(spark, [(key,)], "key string").scalar()


def keyed_digest(secret: Column, *keys: Column) -> Column:
    """Hash `keys` to 64 hex digits, unpredictable without `secret` (see `conceal_secret`)."""
    inner_digest = F.sha2(
        F.concat_ws("|", secret, *(key.cast("string") for key in keys)), 256
    )
    # Hash twice to prevent length extension attacks.
    return F.sha2(inner_digest, 256)


def keyed_uniform_draw(secret: Column, *keys: Column) -> Column:
    """Return a uniform value in (0, 1), unpredictable without `secret` (see `conceal_secret`)."""
    digest = keyed_digest(secret, *keys)
    return (
        F.conv(F.substring(digest, 1, _BITS // 4), 16, 10).cast("long") + 0.5
    ) / 2**_BITS
