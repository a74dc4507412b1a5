"""Ingestion and validation of CSV exports that other storefronts deliver as unparsed records."""
