"""Audit checks that need no model: duplicate claims and business rule violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.copies import FINGERPRINT_COLUMNS, fingerprint
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.numbering import with_row_number
from fleetgauge.plans.staging import checkpointed
from fleetgauge.schema import COST, ENTRY_FIELDS, LITERS, MILEAGE, PRICE

BILL_TOLERANCE_INR = 0.01


def find_duplicate_claims(entries: DataFrame) -> DataFrame:
    """Return entries that duplicate an earlier one on all entry fields, with the original's ID and a copy number.

    Claims are compared by fingerprint to avoid shuffling long notes. Only the duplicates are sorted, and the
    duplicates of a single claim can span any number of partitions.
    """
    claims = entries.withColumns(fingerprint(ENTRY_FIELDS)).select(
        "entry_id", *FINGERPRINT_COLUMNS, "vehicle_id", COST
    )
    originals = Lookup.compute(
        claims.groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.min("entry_id").alias("first_entry_id"), F.count("*").alias("bookings"))
        .filter("bookings > 1")
        .drop("bookings")
    )
    duplicates = originals.join(
        claims, FINGERPRINT_COLUMNS, "entry_id", "inner"
    ).filter("entry_id > first_entry_id")
    numbered_df = with_row_number(
        checkpointed(duplicates.drop(*FINGERPRINT_COLUMNS)),
        "copy_no",
        ["entry_id"],
        ["first_entry_id"],
    )
    return numbered_df.select(
        "entry_id", "first_entry_id", "copy_no", "vehicle_id", COST
    )


def find_rule_violations(
    entries: DataFrame,
    city_states: DataFrame,
    price_bands: DataFrame,
    mileage_bands: DataFrame,
) -> DataFrame:
    """Return one row per entry and violated rule. A rule is skipped if a value it needs is missing."""
    reference_tables = {
        "city": city_states.withColumnRenamed("state_name", "listed_state"),
        "fuel_type": price_bands,
        "vehicle_type": mileage_bands,
    }
    for join_key, reference_df in reference_tables.items():
        entries = Lookup.measure(reference_df).join(entries, [join_key], "entry_id")
    rules = {
        "unknown_city": "city IS NOT NULL AND listed_state IS NULL",
        "unknown_fuel_type": "fuel_type IS NOT NULL AND min_price_inr IS NULL",
        "unknown_vehicle_type": "vehicle_type IS NOT NULL AND min_kmpl IS NULL",
        "wrong_state": "state_name != listed_state",
        "price_out_of_band": f"{PRICE} NOT BETWEEN min_price_inr AND max_price_inr",
        "mileage_out_of_band": f"{MILEAGE} NOT BETWEEN min_kmpl AND max_kmpl",
        "bill_mismatch": f"abs({COST} - {LITERS} * {PRICE}) > {BILL_TOLERANCE_INR}d",
    }
    rule_results = entries.selectExpr(
        "entry_id", *(f"{condition} AS {rule}" for rule, condition in rules.items())
    )
    return (
        rule_results.unpivot("entry_id", list(rules), "broken_rule", "is_broken")
        .filter("is_broken")
        .drop("is_broken")
    )
