"""Per-table data quality profiles and the cross-dataset summary."""
