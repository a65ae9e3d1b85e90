"""Inject synthetic fraud and duplicate claims to test detectors and audits against known cases."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.draws import DEFAULT_SEED, RandomDraws
from fleetgauge.functions.numeric import round_even
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.numbering import SLICE, lookup_by_partition
from fleetgauge.plans.staging import checkpointed
from fleetgauge.schema import COST, DISTANCE, LABEL, LITERS, MILEAGE, PRICE

FRAUD_KINDS = ("high_bill", "low_km_high_fuel")


def inject_anomalies(
    entries: DataFrame,
    share: float = 0.05,
    kinds: Sequence[str] = FRAUD_KINDS,
    factor_range: tuple[float, float] = (2.5, 4.0),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Convert a random `share` of entries with positive litres to labelled fraud, with the kind in `injected_kind`.

    'high_bill' multiplies the litres by a factor drawn from `factor_range`. 'low_km_high_fuel' doubles the litres,
    cuts the distance to a fifth and recomputes the mileage. Both recompute the cost from the entry's price.
    """
    if unknown_kinds := set(kinds) - set(FRAUD_KINDS):
        raise ValueError(f"Unknown kinds of fraud: {sorted(unknown_kinds)}")
    draws = RandomDraws(seed=seed)
    is_sampled = (draws.uniform("fraud") < share) & (F.col(LITERS) > 0)
    kind = F.col("injected_kind")
    liters = F.col(LITERS)
    distance = F.col(DISTANCE)
    is_fraud = kind.isNotNull()
    is_low_km = kind == "low_km_high_fuel"
    factor = F.when(is_low_km, 2.0).otherwise(draws.uniform("padding", *factor_range))
    tampered_columns = {
        LITERS: F.when(is_fraud, round_even(liters * factor, 2)).otherwise(liters),
        DISTANCE: F.when(is_low_km, round_even(distance * 0.2, 1)).otherwise(distance),
    }
    derived_columns = {
        MILEAGE: F.when(
            is_low_km, round_even(distance / F.greatest(liters, F.lit(0.1)), 2)
        ).otherwise(F.col(MILEAGE)),
        COST: F.when(is_fraud, round_even(liters * F.col(PRICE), 2)).otherwise(
            F.col(COST)
        ),
        LABEL: F.when(is_fraud, 1).otherwise(
            F.col(LABEL) if LABEL in entries.columns else 0
        ),
    }
    tagged_df = entries.withColumn(
        "injected_kind", F.when(is_sampled, draws.choice("fraud kind", kinds))
    )
    return tagged_df.withColumns(tampered_columns).withColumns(derived_columns)


def inject_duplicates(
    entries: DataFrame, share: float = 0.05 / 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replace a random `share` of entries with a duplicate of the previous entry, including its label.

    Duplicates can chain. Ids and the row count are preserved, and `copied_from` holds the source entry's id. Only
    the ids are range-partitioned and sorted; each partition starts from the last original id in earlier partitions.
    """
    entry_id = F.col("entry_id")
    min_id = entries.agg(F.min("entry_id")).first()[0] or 0
    is_original = (RandomDraws(seed=seed).uniform("duplicate") >= share) | (
        entry_id == min_id
    )
    ids_df = entries.select(entry_id).repartitionByRange(entry_id)
    ids_df = checkpointed(ids_df.withColumn(SLICE, F.spark_partition_id()))
    last_ids = dict(
        ids_df.groupBy(SLICE)
        .agg(F.max(F.when(is_original, entry_id).otherwise(min_id)))
        .collect()
    )
    preceding_ids = (
        last_ids.get(partition_id, min_id)
        for partition_id in range(max(last_ids, default=0))
    )
    carryover_id = lookup_by_partition(
        itertools.accumulate(preceding_ids, max, initial=min_id)
    )

    source_id = F.max(F.when(is_original, entry_id)).over(
        Window.partitionBy(SLICE).orderBy(entry_id)
    )
    source_ids_df = ids_df.select(
        entry_id, F.coalesce(source_id, carryover_id).alias("copied_from")
    )
    duplicate_lookup = Lookup.compute(source_ids_df.filter(~is_original))
    duplicates_df = entries.withColumnRenamed("entry_id", "copied_from").join(
        duplicate_lookup.hinted, "copied_from"
    )
    return entries.filter(is_original).unionByName(
        duplicates_df, allowMissingColumns=True
    )
