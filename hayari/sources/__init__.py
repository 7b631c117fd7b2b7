"""Readers and parsers for the input tables, dictionaries, settings and the raw feed."""
