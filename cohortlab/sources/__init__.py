"""Scans and sinks: stored tables, uploaded CSV files, SQL over registered views, file exports."""

from cohortlab.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
