"""Municipality and state keys.

A municipality key is a string, such as `02004`. Ping-level data stores it as an integer, 2004,
which sorts the same way and is far cheaper to build, group and shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATE_DIGITS = 2
MUNICIPALITY_DIGITS = 3
KEY_DIGITS = STATE_DIGITS + MUNICIPALITY_DIGITS


def _try_cast_int(col_name: str) -> Column:
    return F.col(col_name).try_cast("int")


def is_located(state_col: str = "cve_ent", mun_col: str = "cve_mun") -> Column:
    """Return whether the state and municipality codes are both non-null."""
    return F.col(state_col).isNotNull() & F.col(mun_col).isNotNull()


def municipality_number(state_col: str = "cve_ent", mun_col: str = "cve_mun") -> Column:
    """Build the integer municipality key: (2, 4) gives 2004. Null if either code is null.

    Codes may be numbers or strings. A code that does not fit its allotted digits fails the job,
    since the resulting key would collide with another municipality's.
    """
    in_range = _try_cast_int(state_col).between(0, 10**STATE_DIGITS - 1)
    in_range &= _try_cast_int(mun_col).between(0, 10**MUNICIPALITY_DIGITS - 1)
    key = _try_cast_int(state_col) * 10**MUNICIPALITY_DIGITS + _try_cast_int(mun_col)
    message = F.format_string(
        "the codes %s and %s make no municipality key", state_col, mun_col
    )
    return F.when(in_range, key).when(
        is_located(state_col, mun_col), F.raise_error(message)
    )


def padded_key(numeric_key: Column) -> Column:
    """Zero-pad a numeric municipality key to five characters."""
    return F.lpad(numeric_key.cast("string"), KEY_DIGITS, "0")


def unpadded_key(key: Column | str) -> Column:
    """Strip the leading zero from a five-character municipality key, as in legacy matrix files."""
    return F.regexp_replace(key, "^0", "")


def municipality_key(state_col: str = "cve_ent", mun_col: str = "cve_mun") -> Column:
    """Build the five-character key: (2, 4) gives `02004`. Null if either code is null."""
    return padded_key(municipality_number(state_col, mun_col))


def municipality_key_unpadded(
    state_col: str = "cve_ent", mun_col: str = "cve_mun"
) -> Column:
    """Build the legacy matrix key, with the state code as is: 2 gives `2004`, "02" `02004`."""
    mun_code = F.right(municipality_key(state_col, mun_col), F.lit(MUNICIPALITY_DIGITS))
    return F.concat(F.col(state_col).cast("string"), mun_code)


def municipality_of(zone: Column | str) -> Column:
    """Extract the municipality prefix from a census zone key."""
    return F.substring(zone, 1, KEY_DIGITS)


def state_of(zone: Column | str) -> Column:
    """Extract the state prefix from a census zone or municipality key."""
    return F.substring(zone, 1, STATE_DIGITS)
