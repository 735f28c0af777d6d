"""I/O for Parquet tables, directories of CSV exports, and shared scratch space."""
