"""Account-level jobs on bank statements and ledgers."""
