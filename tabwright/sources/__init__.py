"""Readers for sample files and Parquet tables, and storage for job output tables."""
