"""Column expressions for keys, times, distances, weights and file names."""
