"""Operators that prepare text, embeddings and conversations for model training."""
