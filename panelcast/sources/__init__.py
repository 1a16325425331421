"""Readers for the panel's tables: fixed schemas, cleaning and quarantine."""
