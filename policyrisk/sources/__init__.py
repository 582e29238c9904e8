"""I/O for input tables, CSV files, stored results and scratch space."""
