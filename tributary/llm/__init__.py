"""Operators for preparing language-model training data: packing, tokens, secrets, duplicates, archives, scores."""
