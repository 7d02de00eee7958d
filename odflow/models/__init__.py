"""Statistical flow models fitted on aggregated ping data."""
