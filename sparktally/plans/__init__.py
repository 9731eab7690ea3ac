"""Jobs: each reads tables from a folder, runs the operators and returns a DataFrame."""
