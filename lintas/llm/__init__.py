"""Operators that prepare web-scale text corpora for training language models."""
