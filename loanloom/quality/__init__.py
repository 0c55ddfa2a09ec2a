"""Data quality: row-level validation rules, raw data profiling, and quality gates between layers."""
