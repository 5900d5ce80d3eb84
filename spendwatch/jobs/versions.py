"""Partitioning of the flag table by model version, and saved verdicts for replaced flags."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, sha2

from spendwatch.schema import FLAGS, Table
from spendwatch.sources.store import Snapshot

# The latest verdict per model version and record, saved when a detection run replaces the flag.
SAVED_VERDICTS = Table(
    "kept_verdicts",
    {
        "model_version": "string",
        "record_id": "bigint",
        "flag_id": "bigint",
        "analyst_feedback": "string",
        "feedback_timestamp": "timestamp_ntz",
        "reviewed_by_role": "string",
        "feedback_event_id": "bigint",
    },
)

_PARTITION_PREFIX = "flags"


def version_partition_name(version: str) -> str:
    """Return the name of the partition that holds a model version's flags."""
    return _PARTITION_PREFIX + hashlib.sha256(version.encode()).hexdigest()[:32]


def version_partition_column() -> Column:
    """Return `version_partition_name` as a column. Null versions get their own partition."""
    return concat_ws(
        "", lit(_PARTITION_PREFIX), sha2("model_version", 256).substr(1, 32)
    )


def list_unversioned_partitions(store: Snapshot) -> list[str]:
    """Return all flag table partitions, or an empty list if already partitioned by version."""
    partitions = list(store.parts(FLAGS))
    return (
        []
        if all(name.startswith(_PARTITION_PREFIX) for name in partitions)
        else partitions
    )
