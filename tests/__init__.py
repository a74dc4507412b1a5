"""Tests for marketmill. Set `TEST_DATA_DIR` to the directory with sf0.001, sf0.01 and sf0.1."""
