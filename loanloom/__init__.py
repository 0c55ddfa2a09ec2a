"""A Spark warehouse, data quality checks and risk analytics for personal-loan applications."""
