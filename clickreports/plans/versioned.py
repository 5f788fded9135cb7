"""A small versioned-state protocol for jobs that must survive a restart.

Each step of a job writes its complete new state into a fresh folder
``<root>/state-<step>-<id>`` and then publishes it by creating the record
``<root>/_published/<step>.json`` naming that folder and the progress made.
Records are created atomically and never changed; the current state is the
one named by the record of the highest step.  A step stopped midway leaves
the last published state untouched, its partial folder is never read, and
nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from clickreports.workspace import list_names, read_small_text, write_small_text

PUBLISHED = "_published"


class VersionedState:
    """Published states of one job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> dict[str, Any] | None:
        """The record of the highest published step, or None before the first."""
        steps = [n for n in list_names(self.spark, f"{self.root}/{PUBLISHED}") if n.endswith(".json")]
        if not steps:
            return None
        text = read_small_text(self.spark, f"{self.root}/{PUBLISHED}/{max(steps)}")
        return json.loads(text)

    def new_folder(self, step: int) -> str:
        """A folder for the next state; unique, so a retried step never reuses one."""
        return f"{self.root}/state-{step:08d}-{uuid.uuid4().hex[:8]}"

    def publish(self, step: int, record: dict[str, Any]) -> None:
        """Publish ``record`` as step ``step``; fails if that step was published already."""
        write_small_text(
            self.spark,
            f"{self.root}/{PUBLISHED}/{step:012d}.json",
            json.dumps({**record, "step": step}, sort_keys=True),
        )
