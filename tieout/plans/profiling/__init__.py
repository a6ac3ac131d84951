"""Jobs that profile the data before reconciliation."""
