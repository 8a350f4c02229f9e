"""Named jobs: each reads the tables of a folder, takes its parameters and returns a DataFrame."""
