"""Readers and writers for landed polls, snapshot folders, archives and stored tables."""
