"""Lookup joins against a table with one row per key, using broadcast or salting to handle size and skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.staging import checkpointed

BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 32
# SQL expressions that estimate the size of variable-length values, on top of the fixed 8 bytes per field.
_BYTE_SIZE_EXPRS = {
    **dict.fromkeys(("string", "binary"), "octet_length({})"),
    **dict.fromkeys(("array", "map", "struct"), "2 * octet_length(string({}))"),
}
# A key outside the 10,000 most frequent holds at most 1/10,000 of the rows and needs no salting.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 200_000
MAX_SALTS = 8192
# Sampling fraction used to estimate the row counts of hot keys.
ESTIMATE_SHARE = 0.001
# A stream's hot keys are not known in advance, so every key gets this many salts.
STREAM_SALTS = 16


@dataclass(frozen=True)
class Lookup:
    """A lookup table and whether it is small enough to broadcast.

    Cities, fuel types and departments are free text, so even tables keyed by them are unbounded in size.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def measure(cls, df: DataFrame) -> "Lookup":
        """Build a lookup by estimating the size of `df`, which should be cheap to rescan (e.g. a stored table)."""
        widths = (
            _BYTE_SIZE_EXPRS.get(field.dataType.typeName(), "0").format(
                f"`{field.name}`"
            )
            for field in df.schema
        )
        row_bytes = " + ".join(f"8L + coalesce({width}, 0)" for width in widths)
        total_bytes = df.selectExpr(f"sum({ROW_OVERHEAD_BYTES} + {row_bytes})").first()[
            0
        ]
        return cls(df, (total_bytes or 0) <= BROADCAST_BYTES)

    @classmethod
    def compute(cls, df: DataFrame) -> "Lookup":
        """Build a lookup from a query, checkpointing it so that it runs only once."""
        return cls.measure(checkpointed(df))

    def part(self, condition: Column, *columns: Column | str) -> "Lookup":
        """Filter and project this lookup. The size is re-estimated only if the original is too large to broadcast."""
        subset_df = self.table.filter(condition).select(*columns)
        return (
            Lookup(subset_df, is_small=True)
            if self.is_small
            else Lookup.measure(subset_df)
        )

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small. Sufficient when the other join side is not skewed."""
        return F.broadcast(self.table) if self.is_small else self.table

    def join(
        self, fact_df: DataFrame, on: Sequence[str], row_id: str, how: str = "left"
    ) -> DataFrame:
        """Add this lookup's columns to `fact_df` with a left or inner join.

        A small lookup is broadcast. Otherwise both sides are shuffled, and hot keys are salted with a
        hash of `row_id`.
        """
        if self.is_small:
            return fact_df.join(self.hinted, list(on), how)
        if fact_df.isStreaming:
            salted_df = fact_df.withColumn(
                "_salt", F.pmod(F.hash(row_id), STREAM_SALTS)
            )
            replicated_df = self.table.withColumn(
                "_salt", F.explode(F.lit(list(range(STREAM_SALTS))))
            )
            return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
        return _salted_join(fact_df, self.table, on, row_id, how)


def filter_by_keys(df: DataFrame, keys: Lookup) -> DataFrame:
    """Return the rows of a stored table that match `keys`. Keys must be unique on both sides.

    A range filter on the first key column is pushed down to the scan, so Parquet statistics can skip files.
    """
    key_cols = keys.table.columns
    min_key, max_key = keys.table.agg(F.min(key_cols[0]), F.max(key_cols[0])).first()
    return df.filter(F.col(key_cols[0]).between(min_key, max_key)).join(
        keys.hinted, key_cols, "left_semi"
    )


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], row_id: str, how: str
) -> DataFrame:
    # Identify hot keys by hash, which bounds the broadcast size and also salts a hot null key. Their row
    # counts are estimated from a sample, which affects partition balance but never the result.
    key_hash = F.xxhash64(*on)
    salts_needed = F.ceil(F.count("*") / (ESTIMATE_SHARE * ROWS_PER_SALT))
    hot_keys_df = checkpointed(
        fact_df.sample(ESTIMATE_SHARE, seed=0)
        .groupBy(key_hash.alias("_key"))
        .agg(F.least(salts_needed, F.lit(MAX_SALTS)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_df = add_salt(fact_df, F.pmod(F.xxhash64(row_id), num_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
