"""Silver: typed, standardized tables with one row per order, customer and product."""
