"""Readers for the raw input tables and for spreadsheet workbooks."""
