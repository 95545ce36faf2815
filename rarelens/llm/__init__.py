"""Operators that clean, deduplicate, label and mix text corpora for model
training.  Nothing outside this package depends on it."""
