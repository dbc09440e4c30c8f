"""Readers for the stored raw tables and for delivered workbooks and CSV files."""
