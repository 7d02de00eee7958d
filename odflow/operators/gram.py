"""Dot products between the columns of a tall sparse matrix.

Comparing days by their edges, or municipalities by their visitors, needs the Gram matrix X^T X of
a matrix with very many rows and few columns. A self-join would emit every pair within every row.
Instead, each task multiplies its own row blocks and only the partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of cells in a dense block, unless a single matrix row is wider.
BLOCK_CELLS = 2_000_000


def column_products(
    entries: DataFrame,
    row_keys: Sequence[str],
    column_key: str,
    value: Column,
    *,
    diagonal: bool = True,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return the exact `dot` product and `shared` row count of columns `a` <= `b` that share a row.

    `entries` must have one positive integer `value` per `row_keys` and `column_key`. The column key
    must have low cardinality, such as dates or municipalities, since each row is collected into an
    array.
    """
    label_type = entries.schema[column_key].dataType.simpleString()
    cell = F.struct(F.col(column_key).alias("label"), value.cast("long").alias("value"))
    vectors = entries.groupBy(*row_keys).agg(F.collect_list(cell).alias("cells"))
    if not diagonal:
        vectors = vectors.filter(F.size("cells") > 1)

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_columns = len(batch["label"].flatten().unique())
            rows_per_block = max(1, block_cells // max(1, n_columns))
            for start in range(0, batch.num_rows, rows_per_block):
                block = batch.slice(start, rows_per_block)
                labels = block["label"].flatten().dictionary_encode()
                row_indices = np.repeat(
                    np.arange(block.num_rows), block["label"].value_lengths()
                )
                dense = np.zeros((block.num_rows, len(labels.dictionary)))
                dense[row_indices, labels.indices.to_numpy()] = (
                    block["value"].flatten().to_numpy()
                )
                nonzero_mask = np.sign(dense)
                shared = nonzero_mask.T @ nonzero_mask
                dot = dense.T @ dense
                if dot.max() >= 2**53:
                    dot = dense.astype(np.int64).T @ dense.astype(np.int64)
                a, b = np.nonzero(np.triu(shared, 0 if diagonal else 1))
                pair_labels = [labels.dictionary.take(a), labels.dictionary.take(b)]
                partial_sums = [
                    dot[a, b].astype(np.int64),
                    shared[a, b].astype(np.int64),
                ]
                yield pa.record_batch(
                    pair_labels + partial_sums, names=["a", "b", "dot", "shared"]
                )

    return (
        vectors.select("cells.label", "cells.value")
        .mapInArrow(
            multiply_blocks,
            f"a {label_type}, b {label_type}, dot bigint, shared bigint",
        )
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.sum("dot").alias("dot"), F.sum("shared").alias("shared"))
    )
