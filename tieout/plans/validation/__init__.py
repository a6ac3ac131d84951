"""Jobs that apply data quality rules."""
