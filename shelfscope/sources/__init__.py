"""Readers and extractors: stored tables, captured pages and store catalogues."""
