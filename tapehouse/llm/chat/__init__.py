"""Normalize chat records of any known layout to canonical turns and format them as training text."""
