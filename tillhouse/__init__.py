"""A sales warehouse for an online shop: raw feeds to Bronze, Silver, a star schema and reports."""
