"""Jobs that write and query the audit log."""
