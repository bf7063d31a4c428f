"""Brute-force Python reference implementations for results that are hard to express in SQL."""
