"""Readers and writers for the input tables, the landing zone and the lakehouse."""
