"""Data I/O: raw tables, CSV loaders and their load history, materialized tables, exports and backups."""
