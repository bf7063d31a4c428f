"""Document- and sentence-level toxicity scoring, trained on document-level labels."""
