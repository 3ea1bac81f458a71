"""I/O for input tables, CSV reports, versioned tables and scratch storage."""
