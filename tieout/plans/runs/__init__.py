"""End-to-end audited pipelines, from ingestion to export."""
