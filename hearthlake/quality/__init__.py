"""Data quality checks within a single system: rules, profiling, foreign keys, schemas and quarantine gates."""
