"""Gold layer: a star schema with date, product and customer dimensions and a sales fact table."""
