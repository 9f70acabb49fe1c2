"""Fault injection helpers for testing job recovery."""

from contextlib import contextmanager

import pytest

from cubeloom.sources.files import HadoopFileSystem


@contextmanager
def stop_before_publishing(table_folder: str, after: int = 0):
    """Inject a failure between a table's data write and its commit, and expect the job to fail.

    The first ``after`` commits to the table in ``table_folder`` are allowed to succeed.
    """
    original_publish = HadoopFileSystem.publish_text
    allowed_commits = iter(range(after))

    def publish_or_fail(fs, path, text):
        if f"/{table_folder}/versions/" in path and next(allowed_commits, None) is None:
            raise RuntimeError("stopped by the test")
        original_publish(fs, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
