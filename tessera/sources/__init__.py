"""Readers and writers: the raw tables, CSV / JSON / Parquet / text files and storage layouts."""
