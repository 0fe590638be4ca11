"""Structured Streaming jobs. Each processes the available data, writes its output, and exits.

Feeds publish events days late and revise them even later, so no job sets a watermark and late
data is never dropped. Each job resumes from a checkpoint stored alongside its tables.
"""
