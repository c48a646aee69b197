"""Exploratory models built on the data marts, with experiment tracking for reproducibility."""
