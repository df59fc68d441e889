"""End-to-end jobs: each reads the input tables from a data folder, runs the
operators and returns the result DataFrame (optionally storing it)."""
