"""Readers and writers: Parquet tables, CSV exports, versioned tables, model artefacts."""
