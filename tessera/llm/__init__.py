"""Operators for preparing language-model training data: cleaning, de-duplication, encoding, packing."""
