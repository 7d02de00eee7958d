"""Writers for ping archives and published CSV files."""
