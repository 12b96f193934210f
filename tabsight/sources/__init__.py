"""Readers for the raw input tables and for spreadsheet workbooks."""

from tabsight.sources.tables import read_table, read_clean

__all__ = ["read_table", "read_clean"]
