"""Operators that prepare training text: filtering, de-duplication, mixing, packing,
extraction and search over documents, web pages and embeddings."""
