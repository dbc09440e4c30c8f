"""Batch jobs: each takes DataFrames and an output folder, and writes tables into that folder."""
