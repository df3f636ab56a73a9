"""Data I/O: schemas, Parquet tables, CSV deliveries, persisted state and output files."""
