"""Operators that prepare web-scale text and vectors for language-model training."""
