"""Catalog analytics. Each analysis takes stored or computed fact rows as ``events``."""
