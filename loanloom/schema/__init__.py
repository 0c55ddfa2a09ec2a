"""Schema definitions for the application fields, the star schema and the stored tables."""
