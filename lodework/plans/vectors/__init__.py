"""Pretrained word vectors: analogies, similarity search and export."""
