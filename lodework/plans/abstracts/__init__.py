"""Research abstract analysis: text preprocessing, context windows and word embeddings."""
