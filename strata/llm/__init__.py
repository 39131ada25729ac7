"""Operators that prepare, filter, index and encode text for language-model training."""
