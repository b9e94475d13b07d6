"""Parquet tables, text files and whole stored files as DataFrames."""
