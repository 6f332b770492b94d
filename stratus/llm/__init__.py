"""Preparing text for language-model training: extraction, filtering, near-duplicate
removal, secret scanning, tokenisation, packing, formatting and vector search."""
