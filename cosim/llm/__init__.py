"""Operators that prepare text and vectors for training: similarity joins,
classifiers, scans, mixing and packing."""
