"""LLM training data preparation from raw documents, web pages and conversations."""
