"""Models trained on historical marketplace data and evaluated on later data."""
