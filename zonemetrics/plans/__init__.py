"""End-to-end jobs: each reads the raw tables under a folder and returns a DataFrame."""
