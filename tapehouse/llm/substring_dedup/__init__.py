"""Remove text that already appears in an earlier document.

Two searches feed a single removal step. `paragraphs` finds near-duplicate paragraphs using MinHash
LSH. Paragraph-level similarity misses passages embedded in other text, so `passages` finds long
exact matches regardless of where they start and end.
"""
