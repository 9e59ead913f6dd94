"""Transform string-typed raw tables into typed staging models, clean snapshots, a star schema and change history."""
