"""Test that sharding preserves bundled records and co-locates those with the same key."""

from __future__ import annotations

import numpy as np
import pytest

from odflow.llm.documents import select_id_and_text
from odflow.llm.shards import Records, Shards, find_hot_keys
from tests.llm.building import to_multiset, documents


@pytest.mark.parametrize("shards", [Shards(1), Shards(20), Shards(20, fan_out=3)])
def test_records_with_same_key_are_assigned_to_same_shard(spark, shards):
    rows = [(sign * n**7, "é" * (n % 9)) for n in range(300) for sign in (1, -1)]

    def to_keyed_records(chunk):
        ids = chunk["doc_id"].to_numpy()
        return ids % 50, Records([ids, np.zeros(len(ids), int)], chunk["text"])

    def tag_with_shard(records):
        ids, zeros = records.fields
        return [ids + zeros, records.payload, np.full(len(ids), ids.max())]

    bundles_df = shards.deal(
        select_id_and_text(documents(spark, rows)), to_keyed_records
    )
    actual = shards.apply(
        bundles_df, tag_with_shard, "doc_id long, text string, shard long"
    ).collect()
    assert to_multiset([row[:2] for row in actual]) == to_multiset(rows)
    assert len({(row.doc_id % 50, row.shard) for row in actual}) == len(
        {n % 50 for n, _ in rows}
    )
    assert shards.count / 2 < len({row.shard for row in actual}) <= shards.count


def test_hot_keys_are_sorted_by_descending_frequency(spark):
    docs_df = documents(
        spark, [(n, "") for n in [*[7] * 3000, *[-1] * 6000, *range(3000)]]
    )
    hot_keys = find_hot_keys(
        select_id_and_text(docs_df), lambda chunk: chunk["doc_id"].to_numpy(), 1000
    )
    assert hot_keys.view(np.int64).tolist() == [-1, 7]
