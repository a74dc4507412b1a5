"""The star schema: four dimensions around a fact table of order items."""
