"""End-to-end jobs. Each takes DataFrames; each ``*_from_tables`` function
reads the landing tables from a folder and returns the job's result."""
