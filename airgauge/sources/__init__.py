"""Data sources and sinks: the hub, Parquet and database tables, and shared scratch space."""
