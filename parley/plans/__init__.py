"""Table maintenance and load pipelines: the jobs that change stored data."""
