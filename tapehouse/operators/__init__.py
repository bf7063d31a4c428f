"""Pure DataFrame transformations. They never read the system clock or modify stored tables."""
