"""Fault injection helpers that fail a job at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

from quakehouse.storage import Folder


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_before_publishing(table_name: str):
    """Raise ``Stopped`` after the table's files are written but before they are published."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, *args) -> None:
        if folder.location.endswith(f"/{table_name}"):
            raise Stopped(table_name)
        original_publish(folder, *args)

    with patch.object(Folder, "publish_text", publish_or_fail):
        yield
