"""Quakehouse: a PySpark warehouse for earthquake feeds.

Landed feed responses are loaded into daily snapshots, then raw, staging, fact and summary tables.
These are validated, monitored and analysed with standard batch or streaming DataFrame jobs.
"""

__version__ = "0.1.0"
