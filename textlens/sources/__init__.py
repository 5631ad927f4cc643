"""Readers and writers: Parquet tables, CSV corpora, JSON reports, saved models."""
