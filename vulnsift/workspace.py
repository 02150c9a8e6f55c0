"""Shared storage for models, tables and stream checkpoints.

Everything a job persists lives below the folder that the cluster names in
``spark.checkpoint.dir``; that folder must be on storage every executor can reach.
Only a local-mode session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Root folder for persisted state, read from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage")
    key = sc.applicationId
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="vulnsift-")
        sc.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def digest(*parts: object) -> str:
    """Short stable name for a set of inputs, used to key persisted state."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def state_path(spark: SparkSession, kind: str, *key: object) -> str:
    """Stable folder for state that later runs over the same input reuse."""
    return f"{work_dir(spark)}/vulnsift/{kind}/{digest(*key)}"


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder for one run's output."""
    return f"{work_dir(spark)}/vulnsift/{kind}/{uuid.uuid4().hex}"
