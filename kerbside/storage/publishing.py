"""Overwrite a directory, or some of its partitions, so that a failed write preserves the old data.

New files are written once, to a staging directory next to the target. It is renamed to ``ready``
only after the write completes, and only a ready directory is committed to the target. If a job is
interrupted between those renames, the next job to access the target finishes the commit.

Overwritten data is never deleted. It is archived under ``_retired`` next to the target, where an
operator can restore it and where a retention policy should eventually expire it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from kerbside.storage import files

STAGING, RETIRED = "_staging", "_retired"
READY_WHOLE = "ready-whole"
READY_PARTS = "ready-parts"


def publish(
    spark: SparkSession,
    uri: str,
    write_fn: Callable[[str], object],
    parts_only: bool = False,
) -> None:
    """Call ``write_fn`` with a new staging URI, then replace the target with its output.

    With ``parts_only``, only the ``name=value`` partitions that were written are overwritten.
    """
    commit_pending(spark, uri)
    staging_uri = _sibling_uri(uri, STAGING, f"draft-{uuid.uuid4().hex}")
    try:
        write_fn(staging_uri)
    except Exception:
        files.remove(spark, staging_uri)
        raise
    is_full_overwrite = not (parts_only and files.exists(spark, uri))
    files.rename(
        spark,
        staging_uri,
        _sibling_uri(uri, STAGING, READY_WHOLE if is_full_overwrite else READY_PARTS),
    )
    commit_pending(spark, uri)
    for orphan_name in files.names(spark, _sibling_uri(uri, STAGING)):
        files.rename(
            spark,
            _sibling_uri(uri, STAGING, orphan_name),
            _sibling_uri(uri, RETIRED, orphan_name),
        )


def commit_pending(spark: SparkSession, uri: str) -> None:
    """Commit any staged write that is marked ready to the target directory."""
    ready_table_uri, ready_partitions_uri = (
        _sibling_uri(uri, STAGING, name) for name in (READY_WHOLE, READY_PARTS)
    )
    archive_uri = _sibling_uri(uri, RETIRED, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")

    def archive_and_replace(ready_uri: str, *segments: str) -> None:
        target_uri = files.join_uri(uri, *segments)
        if files.exists(spark, target_uri):
            files.rename(spark, target_uri, files.join_uri(archive_uri, *segments))
        files.rename(spark, files.join_uri(ready_uri, *segments), target_uri)

    if files.exists(spark, ready_table_uri):
        archive_and_replace(ready_table_uri)
    if files.exists(spark, ready_partitions_uri):
        for name in files.names(spark, ready_partitions_uri):
            if "=" in name:
                archive_and_replace(ready_partitions_uri, name)
        files.rename(
            spark, ready_partitions_uri, files.join_uri(archive_uri, "_markers")
        )


def _sibling_uri(uri: str, sibling_dir: str, *segments: str) -> str:
    parent, separator, name = str(uri).rstrip("/").rpartition("/")
    return files.join_uri(parent + separator + sibling_dir, name, *segments)
