"""Operators for preparing text corpora for training, each a DataFrame-to-DataFrame job."""
