"""Jobs that build and maintain the ledger."""
