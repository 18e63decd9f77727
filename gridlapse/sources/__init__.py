"""Input readers for Parquet tables and the publishers' raw files, and storage for results."""
