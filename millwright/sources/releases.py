"""Publish several outputs atomically on file systems without locking or atomic renames."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from millwright.workspace import list_completed_outputs, tentative_folder, write_file

_RELEASE_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]{32}")


class Release(NamedTuple):
    """A release's number and folder. Concurrent writers may get the same number."""

    number: int
    folder: str


class ReleaseStore:
    """Numbered release subfolders, each committed by writing an empty ``_SUCCESS`` marker file.

    Every attempt writes to its own folder, and published releases are immutable. A job can therefore be interrupted
    at any point, and neither a retry nor a concurrent job affects in-progress reads of an earlier release.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def published(self) -> list[Release]:
        """List the published releases, newest first."""
        matches = filter(
            None,
            map(
                _RELEASE_NAME_PATTERN.fullmatch,
                list_completed_outputs(self.spark, self.path),
            ),
        )
        return sorted(
            (Release(int(match[1]), f"{self.path}/{match[0]}") for match in matches),
            reverse=True,
        )

    @contextmanager
    def next(self) -> Iterator[Release]:
        """Yield the next release and publish it if the block exits without an exception."""
        number = 1 + max((release.number for release in self.published()), default=0)
        with tentative_folder(self.spark, f"{self.path}/{number:06}-") as folder:
            yield Release(number, folder)
        write_file(self.spark, f"{folder}/_SUCCESS")
