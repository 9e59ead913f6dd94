"""Data tests, profiling and reconciliation for the raw tables and the warehouse."""
