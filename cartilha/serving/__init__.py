"""Publish marts to a document store by keyed upsert."""
