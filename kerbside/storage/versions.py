"""A commit log of numbered JSON manifests, where the highest number is the current version."""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from kerbside.storage import files


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed a version between this job's read and its write."""


class VersionLog:
    """The manifests ``1.json``, ``2.json``, ... in the ``_versions`` folder of a table or model."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = files.join(folder, "_versions")

    def _path(self, version: int) -> str:
        return files.join(self._folder, f"{version}.json")

    def latest(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, version: int) -> dict[str, Any]:
        return json.loads(files.read_text(self._spark, self._path(version)))

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        try:
            files.write_text_atomic(
                self._spark, self._path(version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job wrote {self._path(version)}"
            ) from error
