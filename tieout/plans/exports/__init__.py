"""Jobs that export tables and results to files."""
