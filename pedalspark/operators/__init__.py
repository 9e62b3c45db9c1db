"""Ordered-sequence operators that stay balanced under skewed keys."""
