"""Where jobs keep the tables they write.

Jobs that produce tables (stores, audits, quarantines, models, stream
checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``; that folder is reachable from every executor and
survives the loss of any one of them. Each run takes a fresh subfolder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder; "
            "jobs write their tables below it"
        )
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/jobtrawl/{job}-{uuid.uuid4().hex[:12]}"


def at_once(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """The results of steps that do not need one another. Their Spark jobs run side by side, so that a
    short one does not leave the cores idle while it is planned."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
