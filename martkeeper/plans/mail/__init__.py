"""Mail API event log ingestion, load audits and delivery reports."""
