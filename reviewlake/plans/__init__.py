"""Whole jobs over a dataset folder. Each returns a DataFrame (nothing is collected)."""
