"""Document quality classifier: a small MLP over pooled random-indexing word vectors."""
