"""The Louvain local moving phase, run by each task on its own block of nodes."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gains below this fraction of the maximum possible gain are treated as rounding error.
ROUNDING_TOLERANCE = 1e-12


def move_nodes(links: pd.DataFrame, volume: int) -> pd.DataFrame:
    """Move each source, by ascending strength, to the community with the best modularity gain.

    Each link has a source, target and weight, the target's `community` and that community's total
    strength (`size`), and a `moves` flag for whether the source may move. A source's self-loop
    stores its `strength`. Returns each source as a `node` with its strength and new community.
    Sweeps repeat until no node moves, which is guaranteed because every move increases modularity.
    """
    links = links.sort_values(["source", "target"], ignore_index=True)
    target_ids, _ = pd.factorize(links["target"])
    community_ids, labels = pd.factorize(links["community"], sort=True)
    community = np.zeros(target_ids.max() + 1, int)
    size = np.zeros(len(labels))
    community[target_ids], size[community_ids] = community_ids, links["size"]
    is_self_loop = links["source"] == links["target"]
    weight = links["weight"].mask(is_self_loop, 0).to_numpy()
    rows_by_source = links.groupby("source").indices
    nodes = links[is_self_loop].sort_values(["strength", "source"])
    active_nodes = [
        (target_ids[row.Index], row.strength, rows_by_source[row.source])
        for row in nodes[nodes["moves"]].itertuples()
    ]
    while True:
        previous_community = community.copy()
        for node, strength, rows in active_nodes:
            size[community[node]] -= strength
            candidates, candidate_idx = np.unique(
                community[target_ids[rows]], return_inverse=True
            )
            gains = (
                np.bincount(candidate_idx, weight[rows]) * volume
                - strength * size[candidates]
            )
            current_gain = gains[candidates.searchsorted(community[node])]
            if gains.max() > current_gain + ROUNDING_TOLERANCE * strength * volume:
                community[node] = candidates[gains.argmax()]
            size[community[node]] += strength
        if np.array_equal(community, previous_community):
            break
    new_labels = labels[community[target_ids[nodes.index]]]
    return nodes[["strength"]].assign(node=nodes["source"], community=new_labels)
