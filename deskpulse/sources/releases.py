"""Atomic publishing of warehouse builds."""

from uuid import uuid4

from pyspark.sql import SparkSession

from deskpulse.sources import files
from deskpulse.sources.warehouse import Warehouse

_PUBLISHED_MARKER = "_PUBLISHED"


class Releases:
    """Versioned warehouse builds under one root. Readers see the latest published build.

    Every build gets its own folder and is published by creating one marker file, so a failed or
    interrupted build never affects the current release.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def new_candidate(self) -> Warehouse:
        """Return an empty warehouse with the next build number."""
        build_paths = files.glob_paths(self.spark, f"{self.root}/build-*")
        build_number = (
            max((int(path.split("-")[-2]) for path in build_paths), default=0) + 1
        )
        return Warehouse(
            self.spark, f"{self.root}/build-{build_number:08d}-{uuid4().hex}"
        )

    def publish(self, candidate: Warehouse) -> None:
        """Make a finished candidate visible to readers."""
        files.touch(self.spark, f"{candidate.root}/{_PUBLISHED_MARKER}")

    def current(self) -> Warehouse:
        """Return the latest published warehouse."""
        published_builds = files.list_folders_with_marker(
            self.spark, self.root, _PUBLISHED_MARKER
        )
        if not published_builds:
            raise FileNotFoundError(f"no build has been published under {self.root}")
        return Warehouse(self.spark, f"{self.root}/{published_builds[-1]}")
