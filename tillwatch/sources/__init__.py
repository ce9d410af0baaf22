"""Readers and writers: parquet tables, text lines, labelled outputs and JDBC tables."""
