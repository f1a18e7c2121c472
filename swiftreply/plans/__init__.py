"""Whole jobs: the SQL statement, jobs over catalog tables, and the dump-to-file job."""
