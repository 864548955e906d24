"""Fault injection that simulates a job crashing between two writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from feedlake.sinks.storage import Location

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(*tables: str) -> Iterator[None]:
    """Fail a load to any of ``tables`` between writing and publishing its files, and assert that the block raises."""
    original_publish = Location.publish_text

    def publish_or_fail(location: Location, text: str) -> None:
        if any(f"/{table}/" in location.uri for table in tables):
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_publish(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Location, "publish_text", publish_or_fail)
        yield
