"""Column expressions for short arrays, such as a matrix row or a daily time series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_filled(
    cells: Column, keys: Column, key_field: str, value_field: str
) -> Column:
    """Add a zero entry to `cells` (key-value structs) for each missing key in `keys`, then sort."""
    zeros = F.transform(
        F.array_except(keys, cells[key_field]),
        lambda key: F.struct(
            key.alias(key_field), F.lit(0).cast("long").alias(value_field)
        ),
    )
    return F.sort_array(F.concat(cells, zeros))


def lower_median(values: Column) -> Column:
    """Return the lower median: the element at 1-based index ceil(k / 2) of k sorted values."""
    return F.element_at(F.sort_array(values), F.ceil(F.size(values) / 2).cast("int"))


def array_sum(values: Column, result_type: str = "double") -> Column:
    """Return the sum of the elements, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast(result_type), lambda acc, x: acc + x)
