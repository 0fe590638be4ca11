"""Warehouse layers as pure transformations: raw, staging, fact and summary."""
