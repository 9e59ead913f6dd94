"""Ingestion from a paginated API into a raw zone of JSON pages and manifests, then into string-typed raw tables."""
