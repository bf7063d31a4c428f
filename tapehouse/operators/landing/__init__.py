"""Parsers that turn tables of fetched responses into bronze records. Fetching happens elsewhere."""
