"""End-to-end batch jobs: DataFrames in, one DataFrame out."""
