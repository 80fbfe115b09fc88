"""Atomically published output folders on any Hadoop-compatible file system.

Jobs never overwrite data. Each run writes a new version folder under its output path and commits it with a
marker file. Readers use the latest committed version, so a rerun replaces the previous output atomically,
and a job that fails midway leaves that output readable.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import run_concurrently, make_scratch_path

Reports = Mapping[str, Callable[[], DataFrame]]

FINISHED_MARKER = "_FINISHED"
VERSION_NAME = re.compile(r"v(\d+)-[0-9a-f]+")
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingOutput(FileNotFoundError):
    """Raised when an upstream job's output is missing or uncommitted."""


@dataclass(frozen=True)
class Folder:
    """A file system path with helpers for versioned outputs and small JSON documents."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "Folder":
        """Return the folder at ``path``, defaulting to a unique scratch folder on shared storage."""
        return cls(spark, path or make_scratch_path(spark))

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}") if name else self

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.path.rstrip("/").removesuffix(self.name) or ".")

    def _locate(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def create(self) -> str:
        """Create the folder and return its fully qualified URI, which executors can also use."""
        fs, path = self._locate()
        fs.mkdirs(path)
        return self.uri

    @property
    def uri(self) -> str:
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.isFile(path)

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        fs, path = (self / name)._locate()
        with closing(fs.create(path, False)) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())

    def write_document(self, name: str, document: Any) -> None:
        """Write settings, a model or a summary as one JSON file."""
        self.write_lines(name, [json.dumps(document, indent=1)])

    def read_document(self, name: str = "") -> Any:
        """Read the named JSON file, or the file at this path if ``name`` is omitted."""
        fs, path = (self / name)._locate()
        if not fs.exists(path):
            raise MissingOutput(f"Nothing is saved at {(self / name).path}")
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_reports(self, summaries: Reports, details: Reports | None = None) -> None:
        """Build independent reports concurrently and write each as CSV under its name.

        Summaries are rebalanced into as few files as their size allows. Detail reports scale with the data,
        so they are written without repartitioning.
        """

        def write_report(name: str, build_report: Callable[[], DataFrame]) -> None:
            report_df = (
                build_report().hint("rebalance")
                if name in summaries
                else build_report()
            )
            report_df.write.csv(f"{self.path}/{name}", **CSV_OPTIONS)

        run_concurrently(
            self.spark,
            *(
                partial(write_report, *report)
                for report in {**(details or {}), **summaries}.items()
            ),
        )

    def names(self) -> list[str]:
        """List the names of this folder's direct children, or return an empty list if it does not exist."""
        fs, path = self._locate()
        return (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if self.exists()
            else []
        )

    def move_into(self, parent: "Folder") -> None:
        """Move this folder into ``parent``, which must not already contain an entry with the same name."""
        (fs, path), (_, target) = self._locate(), (parent / self.name)._locate()
        parent.create()
        if fs.exists(target) or not fs.rename(path, target):
            raise OSError(f"Cannot move {self.path} into {parent.path}")

    def _versions(self) -> list[tuple[int, str]]:
        return sorted(
            (int(match[1]), match[0])
            for match in map(VERSION_NAME.fullmatch, self.names())
            if match
        )

    @contextmanager
    def new_version(self) -> Iterator["NewVersion"]:
        """Yield a new version folder and commit it if the block exits without an error."""
        number = max((number for number, _ in self._versions()), default=0) + 1
        version = NewVersion(
            self.spark, (self / f"v{number:06d}-{uuid.uuid4().hex[:8]}").path
        )
        yield version
        version.write_lines(FINISHED_MARKER, [])

    def finished_versions(self) -> Iterator["Folder"]:
        """Iterate over the committed versions, latest first."""
        versions = (self / name for _, name in reversed(self._versions()))
        return (version for version in versions if (version / FINISHED_MARKER).exists())

    def find_current(self) -> "Folder | None":
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.finished_versions(), None)

    def current(self) -> "Folder":
        """Return this folder if committed, else its latest committed version, or raise :class:`MissingOutput`."""
        version = self if (self / FINISHED_MARKER).exists() else self.find_current()
        if version is None:
            raise MissingOutput(
                f"{self.path} holds no finished output; run the job that writes it first"
            )
        return version


class NewVersion(Folder):
    """A version created by this process, and therefore the only kind of folder it may delete."""

    def discard(self) -> None:
        fs, path = self._locate()
        fs.delete(path, True)


class Published(NamedTuple):
    """A job's committed output version and its main table."""

    folder: Folder
    table: DataFrame
