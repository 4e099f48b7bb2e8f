"""Jobs that maintain stored tables: ingestion, quality gates, publishing, recovery and audits."""
