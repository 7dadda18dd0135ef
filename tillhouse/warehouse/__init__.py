"""Export the star schema to the relational warehouse that serves dashboards."""
