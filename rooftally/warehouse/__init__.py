"""Star schema warehouse: table definitions, builds, full and incremental loads, validation and queries."""
