"""Versioned outputs with atomic publishing: readers always see one complete version (an `Edition`).

    vehicle_rankings/
        edition-00000001/report/part-*.csv
        edition-00000001/_manifest.json      commit marker, written last; contains the run metadata
        edition-00000002/report/part-*.csv   no manifest: the job was interrupted, so readers ignore it

Nothing is overwritten or deleted, so a job can safely be interrupted at any point and rerun.
"""

import itertools
import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.staging import materialize_as_parquet
from fleetgauge.sources.folders import Folder

STARTED, MANIFEST = "_started", "_manifest.json"
VERSION_PREFIX = "edition-"

log = logging.getLogger(__name__)


class MissingOutputError(FileNotFoundError):
    """Raised when a report or model is requested before any job has published it."""


class Edition(Folder):
    """One version of an output, containing the files written by a single job run."""

    def is_published(self) -> bool:
        return self.holds(MANIFEST)

    @cached_property
    def facts(self) -> dict[str, Any]:
        """The run metadata stored in the manifest."""
        return json.loads(self.read_text(MANIFEST))

    def publish(self, **metadata: Any) -> "Edition":
        """Commit the edition by writing `metadata` to its manifest, and log the manifest."""
        manifest = json.dumps(metadata, default=str, ensure_ascii=False)
        self.add_text(MANIFEST, manifest)
        log.info("Published %s: %s", self.path, manifest)
        return self


@dataclass
class VersionedOutput:
    """A versioned report, model or table stored under `name` in an output folder.

    Editions are listed once and cached. Later calls only probe for the next number, so a stream that reuses its
    `VersionedOutput` has constant overhead per batch, regardless of how many batches came before.
    """

    spark: SparkSession
    folder: str
    name: str
    _numbers: range | None = field(default=None, init=False, repr=False, compare=False)

    @property
    def home(self) -> Folder:
        return Folder(self.spark, f"{self.folder}/{self.name}")

    def _edition(self, number: int) -> Edition:
        return Edition(self.spark, self.home / f"{VERSION_PREFIX}{number:08d}")

    def _started(self) -> range:
        """Return the numbers of all editions, including unpublished ones."""
        if not self._numbers or not self._edition(self._numbers[-1]).holds(STARTED):
            numbers = [
                int(name.removeprefix(VERSION_PREFIX))
                for name in self.home.names(f"{VERSION_PREFIX}*")
            ]
            self._numbers = range(min(numbers, default=1), max(numbers, default=0) + 1)
        while self._edition(self._numbers.stop).holds(STARTED):
            self._numbers = range(self._numbers.start, self._numbers.stop + 1)
        return self._numbers

    def editions(self) -> Iterator[Edition]:
        """Iterate over the published editions, newest first."""
        return filter(
            Edition.is_published, map(self._edition, reversed(self._started()))
        )

    def read_all(self, subpath: str, schema: str) -> DataFrame:
        """Read the Parquet data at `subpath` across all published editions. Intended for append-only outputs."""

        def find_editions(name: str) -> set[str]:
            return {
                path.partition("/")[0]
                for path in self.home.names(f"{VERSION_PREFIX}*/{name}")
            }

        paths = (
            self.home / f"{name}/{subpath}"
            for name in sorted(find_editions(MANIFEST) & find_editions(subpath))
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def current(self) -> Edition | None:
        """Return the latest published edition, or None if there is none."""
        return next(self.editions(), None)

    def require(self) -> Edition:
        """Return the latest published edition, or raise `MissingOutputError` if there is none."""
        edition = self.current()
        if edition is None:
            raise MissingOutputError(
                f"No complete {self.name} in {self.folder}. Run the job that builds it first."
            )
        return edition

    def draft(self) -> Edition:
        """Create an empty edition that supersedes the current one once published."""
        candidates = map(self._edition, itertools.count(self._started().stop))
        return next(edition for edition in candidates if edition.claim(STARTED))

    def publish_table(self, df: DataFrame) -> DataFrame:
        """Publish `df` as Parquet in the `rows` folder of a new edition, and read it back."""
        draft = self.draft()
        materialized_df = materialize_as_parquet(df, draft / "rows")
        draft.publish(rows=materialized_df.count())
        return materialized_df

    def unfinished(self) -> Edition | None:
        """Return the latest edition if it was started but not published, otherwise None."""
        numbers = self._started()
        return (
            latest
            if numbers and not (latest := self._edition(numbers[-1])).is_published()
            else None
        )

    def has_batch(self, batch_id: int) -> bool:
        """Check whether the current edition is from this micro-batch, which indicates a replay after a restart."""
        edition = self.current()
        return edition is not None and edition.facts.get("batch_id") == batch_id
