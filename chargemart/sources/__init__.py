"""Data sources and sinks: Parquet tables, paginated web APIs, plain files and relational databases."""
