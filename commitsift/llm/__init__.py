"""Operators that prepare text corpora for training language models; see this package's README.md."""
