"""Data quality checks for maintainers of the source tables and vocabularies."""
