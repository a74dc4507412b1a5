"""Data-quality reports on the raw datasets and on the warehouse."""
