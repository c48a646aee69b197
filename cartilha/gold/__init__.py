"""The gold layer: marts with a declared grain, built from approved silver records."""
