"""Readers and writers for N-Triples files, knowledge base Parquet tables, and versioned tables with atomic commits."""
