"""Bronze layer: raw source data with technical metadata."""
