"""Pipeline orchestration: lakehouse setup and end-to-end runs from ingestion to monitoring."""
