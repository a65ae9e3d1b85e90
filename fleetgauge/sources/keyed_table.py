"""A Parquet table that supports upserts by key."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.plans.lookups import Lookup, filter_by_keys
from fleetgauge.plans.staging import materialize_as_parquet
from fleetgauge.sources.outputs import Edition, VersionedOutput

# A folder is compacted with newer changes unless it has more than this many times their row count. This keeps
# both the number of folders and the number of times a row is rewritten at roughly 2 * log10(table rows).
COMPACTION_SIZE_RATIO = 3


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with the non-null columns `key` as its primary key.

    Each upsert writes a new folder, clustered by key. An edition's manifest lists the table's folders and their
    row counts, oldest first. If a key appears in several folders, the newest folder takes precedence.
    """

    output: VersionedOutput
    key: Sequence[str]

    def exists(self) -> bool:
        return self.output.current() is not None

    def read(self) -> DataFrame:
        metadata = self.output.require().facts
        base_df, *delta_dfs = self._read_folders(
            metadata["columns"], metadata["folders"]
        )
        if not delta_dfs:
            return base_df
        updated_keys = Lookup.measure(
            functools.reduce(DataFrame.union, delta_dfs).select(*self.key)
        )
        unchanged_df = base_df.join(updated_keys.hinted, list(self.key), "left_anti")
        return unchanged_df.unionByName(self._newest_rows(delta_dfs)).select(
            *base_df.columns
        )

    def create(self, rows: DataFrame, **metadata: Any) -> Edition:
        """Replace the table's contents with `rows`. They are written as is, so should be roughly sorted by key."""
        return self._publish(rows, {}, metadata)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `rows`. The input is evaluated more than once."""
        return filter_by_keys(self.read(), Lookup.measure(rows.select(*self.key)))

    def upsert(self, rows: DataFrame, **metadata: Any) -> Edition:
        """Update or insert `rows`. The input must be unique by key and is evaluated more than once."""
        edition = self.output.current()
        if edition is None:
            return self.create(rows.repartitionByRange(*self.key), **metadata)
        ddl = edition.facts["columns"]
        retained = dict(edition.facts["folders"])
        to_merge = []
        num_rows = rows.count()
        while (
            retained
            and next(reversed(retained.values())) <= COMPACTION_SIZE_RATIO * num_rows
        ):
            folder, folder_rows = retained.popitem()
            to_merge = [folder, *to_merge]
            num_rows = num_rows + folder_rows
        dfs = [
            *self._read_folders(ddl, to_merge),
            rows.select(*StructType.fromDDL(ddl).names),
        ]
        return self._publish(
            self._newest_rows(dfs).repartitionByRange(*self.key), retained, metadata
        )

    def _read_folders(self, ddl: str, folders: Sequence[str]) -> list[DataFrame]:
        return [
            self.output.spark.read.schema(ddl).parquet(self.output.home / folder)
            for folder in folders
        ]

    def _newest_rows(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row for each key, given `dfs` ordered from oldest to newest."""
        if len(dfs) == 1:
            return dfs[0]
        indexed_dfs = (
            df.withColumn("_order", F.lit(index)) for index, df in enumerate(dfs)
        )
        combined_df = functools.reduce(DataFrame.union, indexed_dfs)
        latest_row = F.max_by(
            F.struct(*dfs[0].drop(*self.key).columns), "_order"
        ).alias("_newest")
        return (
            combined_df.groupBy(*self.key)
            .agg(latest_row)
            .select(*self.key, "_newest.*")
            .select(*dfs[0].columns)
        )

    def _publish(
        self, rows: DataFrame, retained: dict[str, int], metadata: dict[str, Any]
    ) -> Edition:
        draft = self.output.draft()
        count = materialize_as_parquet(rows, draft / "rows").count()
        folders = retained | {
            (draft / "rows").removeprefix(self.output.home / ""): count
        }
        return draft.publish(
            written_rows=count,
            **metadata,
            folders=folders,
            columns=rows.schema.toNullable().toDDL()
        )
