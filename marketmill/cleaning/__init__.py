"""Cleaning, validation and publishing of the nine raw datasets."""
