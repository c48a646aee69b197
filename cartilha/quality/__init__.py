"""Quality gates that block publishing, and reports that identify data quality issues."""
