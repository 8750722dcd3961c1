"""Operators that turn a raw text corpus into training data, and the jobs built on them."""
