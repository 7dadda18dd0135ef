"""Bronze layer: ingest raw source records with audit columns and quarantine invalid records."""
