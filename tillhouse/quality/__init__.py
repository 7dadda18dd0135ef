"""Data quality gates that can fail a run, and quality reports on the sources and stored model."""
