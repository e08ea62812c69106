"""I/O for stored tables, source files, output directories and scratch space."""
