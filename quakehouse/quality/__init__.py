"""Data quality assertions, and profiling to explain why records fail them."""
