"""Raw source profiling: column statistics, frequent values, grain checks and test samples."""
