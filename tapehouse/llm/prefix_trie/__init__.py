"""Build a prefix trie over conversation turns to estimate the savings from prefix caching."""
