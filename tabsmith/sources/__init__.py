"""I/O for input tables, intermediate results, output tables and fitted artifacts."""
