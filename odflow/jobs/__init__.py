"""Jobs that read day partitions and write files: publishing, backfills, loads, late data."""
