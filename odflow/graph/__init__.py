"""Graph metrics for the mobility networks.

Moves are first aggregated to one row per edge, so iteration cost scales with the size of the graph
rather than the number of pings. Loops truncate lineage by checkpointing to the shared workspace.
"""
