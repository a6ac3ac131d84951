"""Jobs that process uploaded CSV files and Excel workbooks."""
