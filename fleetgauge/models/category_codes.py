"""Ordinal encoding of the consumption model's categorical features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.numbering import with_row_number
from fleetgauge.schema import CATEGORIES, require_columns

# Nulls are encoded as a separate category with this label.
MISSING_CATEGORY = "nan"
CODE_COLUMNS = {name: f"{name.removesuffix('_name')}_code" for name in CATEGORIES}


@dataclass(frozen=True)
class CategoryCodes:
    """A lookup table of (column_name, category, code, entries), with zero-based codes in code point order.

    MLlib's StringIndexer holds all values in one process, so it can run out of memory on high-cardinality
    free text such as pasted notes.
    """

    lookup: Lookup

    @classmethod
    def fit(cls, entries: DataFrame) -> "CategoryCodes":
        require_columns(entries, CATEGORIES)
        counts = (
            entries.groupBy(*CATEGORIES)
            .count()
            .unpivot("count", CATEGORIES, "column_name", "category")
            .fillna(MISSING_CATEGORY, "category")
            .groupBy("column_name", "category")
            .agg(F.sum("count").alias("entries"))
        )
        ranked_df = with_row_number(
            counts, "place", ["category"], within=["column_name"]
        )
        return cls(
            Lookup.compute(
                ranked_df.selectExpr(
                    "column_name", "category", "int(place - 1) AS code", "entries"
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryCodes":
        return cls(Lookup.measure(spark.read.parquet(path)))

    @property
    def table(self) -> DataFrame:
        return self.lookup.table

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    def encode(
        self, rows: DataFrame, id_col: str = "entry_id", **constants: str | None
    ) -> DataFrame:
        """Add a code column for each categorical feature. Unseen categories get a null code.

        `constants` gives the features that have the same value in every row. Each is looked up once to avoid a join.
        """
        for name, code_col in CODE_COLUMNS.items():
            lookup = self.lookup.part(
                F.col("column_name") == name, "category", F.col("code").alias(code_col)
            )
            category = F.coalesce(
                F.lit(constants[name]) if name in constants else name,
                F.lit(MISSING_CATEGORY),
            )
            if name in constants:
                matched_row = lookup.table.filter(F.col("category") == category).first()
                rows = rows.withColumn(
                    code_col, F.lit(matched_row and matched_row[code_col]).cast("int")
                )
            else:
                rows = lookup.join(
                    rows.withColumn("category", category), ["category"], id_col
                ).drop("category")
        return rows
