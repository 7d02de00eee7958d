"""128-bit fingerprints that replace long values used only in equality comparisons.

A device id is 64 characters, larger than all other fields of a ping combined. Replacing it with two
64-bit hashes halves the shuffle size and turns string comparisons into integer ones. With a billion
ids, the probability of any collision is about 1e-21.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

# Column names for the device id fingerprint and the whole-row fingerprint.
DEVICE_FINGERPRINT_COLUMNS = ("device", "device_check")
ROW_FINGERPRINT_COLUMNS = ("row", "row_check")


def _fingerprint(*values: Column) -> tuple[Column, Column]:
    return F.xxhash64(*values), F.xxhash64(F.lit(1), *values)


def device_hash(caid: Column) -> Column:
    """Return the first 64 bits of a device id's fingerprint."""
    return _fingerprint(caid.cast("string"))[0]


def with_device(df: DataFrame) -> DataFrame:
    """Add `DEVICE_FINGERPRINT_COLUMNS` from `caid` if missing. A null id gives a null `device`."""
    if set(DEVICE_FINGERPRINT_COLUMNS) <= set(df.columns):
        return df
    caid = F.col("caid")
    primary_hash, check_hash = _fingerprint(caid.cast("string"))
    return df.withColumns(
        dict(
            zip(
                DEVICE_FINGERPRINT_COLUMNS,
                (F.when(caid.isNotNull(), primary_hash), check_hash),
            )
        )
    )


def without_caid(df: DataFrame) -> DataFrame:
    """Replace `caid` with its fingerprint."""
    return with_device(df).drop("caid")


def has_device() -> Column:
    """Return whether a row processed by `with_device` had a non-null device id."""
    return F.col("device").isNotNull()


def row_fingerprint(schema: StructType) -> list[Column]:
    """Return a null-safe fingerprint of all columns in `schema`, as `ROW_FINGERPRINT_COLUMNS`."""
    values = []
    for field in schema:
        value = F.col(f"`{field.name}`")
        # Spark's hash functions skip nulls, so add an explicit null indicator for each column.
        values.append(value.isNull())
        values.append(
            value if isinstance(field.dataType, AtomicType) else F.to_json(value)
        )
    return [
        col.alias(name)
        for col, name in zip(_fingerprint(*values), ROW_FINGERPRINT_COLUMNS)
    ]
