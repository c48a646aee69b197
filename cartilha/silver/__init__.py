"""The silver layer: one canonical record per measurement, from both batch and streaming sources."""
