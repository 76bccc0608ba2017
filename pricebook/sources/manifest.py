"""Versioned JSON manifests that record which output directories are current.

A job writes its data to new directories and then commits the next manifest. Until that commit,
readers see the previous version, so a job can be safely interrupted and restarted at any point.
"""

import json
import re

from pyspark.sql import SparkSession

from pricebook.sources.files import AtomicFolder

_MANIFEST_NAME = re.compile(r"(\d+)\.json")


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job that started from the same version committed first."""


class ManifestLog:
    """A log of manifests in one directory, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = AtomicFolder(spark, folder)

    def latest(self) -> tuple[int, dict]:
        """Return the version and contents of the latest manifest, or ``(0, {})`` if there is none."""
        versions = (
            int(match[1])
            for name in self._folder.names()
            if (match := _MANIFEST_NAME.fullmatch(name))
        )
        version = max(versions, default=0)
        return version, self.read(version) if version else {}

    def read(self, version: int) -> dict:
        """Read the manifest for a version."""
        return json.loads(self._folder.read(_file_name(version)))

    def add(self, version: int, manifest: dict) -> None:
        """Commit a manifest. Raises ``ConcurrentUpdateError`` if another job already committed this version."""
        try:
            self._folder.add(
                _file_name(version),
                json.dumps(manifest, indent=2, sort_keys=True).encode(),
            )
        except FileExistsError as exc:
            raise ConcurrentUpdateError(
                f"{exc} was saved by another job; start this one again"
            ) from None


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
