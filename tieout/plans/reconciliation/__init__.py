"""Key-based reconciliation jobs: summaries, row-level listings and comparison analysis."""
