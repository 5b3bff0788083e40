"""The feature table, its pipeline stages and the jobs that refresh persisted tables."""
