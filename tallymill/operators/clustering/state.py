"""Checkpoint k-means state so that an interrupted fit can resume."""

import json

import numpy as np
from pyspark.sql import SparkSession

from tallymill.operators.clustering.lloyd import Centroids, IterationStats
from tallymill.sources.folders import (
    ScopedPathManager,
    list_names,
    read_small_file,
    write_small_file,
)


class CentroidState:
    """A folder of numbered JSON checkpoints. The latest complete one holds the current state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._written = ScopedPathManager(spark, folder)

    def save(self, centroids: Centroids) -> None:
        """Write a checkpoint, deleting this run's previous one only after the write completes."""
        version = (
            max((int(name.partition("-")[0]) for name in self._names()), default=0) + 1
        )
        path = self._written.new(f"{version:06d}", ".json")
        payload = {
            "ids": centroids.ids,
            "centres": centroids.centres.tolist(),
            "sizes": centroids.sizes,
            "history": [entry._asdict() for entry in centroids.history],
        }
        write_small_file(self._spark, path, json.dumps(payload))
        self._written.remove_all_but(path)

    def load(self) -> Centroids | None:
        """Return the latest checkpoint, or None if there is none. Skips partially written files."""
        for name in reversed(self._names()):
            try:
                payload = json.loads(
                    read_small_file(self._spark, f"{self._folder}/{name}")
                )
            except json.JSONDecodeError:
                continue
            return Centroids(
                ids=tuple(payload["ids"]),
                centres=np.array(payload["centres"]),
                sizes=tuple(payload["sizes"]),
                history=tuple(IterationStats(**entry) for entry in payload["history"]),
            )
        return None

    def _names(self) -> list[str]:
        return [
            name for name in list_names(self._spark, self._folder) if name[0].isdigit()
        ]
