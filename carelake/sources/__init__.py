"""I/O for input CSV files, data directories, stored tables and scratch space."""
