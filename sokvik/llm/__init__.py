"""Operators that prepare a training corpus: filtering, de-duplication, scoring, mixing and packing."""
