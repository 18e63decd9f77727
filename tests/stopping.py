"""Inject a job failure after a table's files are written but before the version is published."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from gridlapse.sources import filesystem


@contextmanager
def stopped_before_publishing(table_path: str) -> Iterator[None]:
    original_publish_marker = filesystem.publish_marker

    def publish_or_fail(spark, marker_path, content):
        if marker_path.startswith(f"{table_path}/versions/"):
            raise OSError("stopped on purpose")
        original_publish_marker(spark, marker_path, content)

    with (
        patch.object(filesystem, "publish_marker", publish_or_fail),
        pytest.raises(Exception, match="stopped on purpose"),
    ):
        yield
