"""Operators that prepare text corpora for language-model training, and ready-to-run jobs for them."""
