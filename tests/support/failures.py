"""Fault injection that crashes a job after its data is written but before it is committed."""

from contextlib import contextmanager
from unittest.mock import patch

from tierhouse.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_before_commit(path_part: str = "_commits"):
    """Patch ``files.create_text`` to raise ``SimulatedCrash`` on paths containing ``path_part``."""
    original_create_text = files.create_text

    def create_or_crash(spark, path, text):
        if path_part in path:
            raise SimulatedCrash(path)
        original_create_text(spark, path, text)

    with patch.object(files, "create_text", create_or_crash):
        yield
