"""Detect licence notices in documents and classify them by licence family."""
