"""Readers of the raw tables, with explicit all-text schemas, typing rules and
quarantine tables for rows that cannot be used."""
