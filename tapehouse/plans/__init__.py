"""Jobs that read sources, apply operators and write tables. All are safe to rerun."""
