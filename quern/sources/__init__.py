"""Readers and writers: Parquet tables, headered CSV, LIBSVM text."""
