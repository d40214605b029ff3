"""Fault injection: crash a job after its data is written but before it is committed."""

import itertools
from contextlib import AbstractContextManager
from unittest.mock import patch

from panelspark.sources.store import VersionLog


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at_commit(commit_number: int) -> AbstractContextManager:
    """Raise :class:`SimulatedCrash` instead of the given commit (1-based). Other commits proceed."""
    commit_counter = itertools.count(1)
    original_add = VersionLog.add

    def add_or_crash(*args, **kwargs):
        if next(commit_counter) == commit_number:
            raise SimulatedCrash("stopped by the test")
        original_add(*args, **kwargs)

    return patch.object(VersionLog, "add", add_or_crash)
