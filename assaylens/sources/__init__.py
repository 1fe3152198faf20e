"""Readers for the input tables and for incoming CSV files and workbooks."""
