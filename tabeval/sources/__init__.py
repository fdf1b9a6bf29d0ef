"""Table schemas, snapshot ingestion, freezing, verification and export."""
