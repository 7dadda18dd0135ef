"""Readers for the shop's source systems. All schemas are explicit, never inferred."""
