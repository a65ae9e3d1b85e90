import dataclasses
import functools
import shutil

from fleetgauge.jobs import consumption as consumption_job
from fleetgauge.models import boosting
from fleetgauge.models.consumption import (
    DEFAULT_BOOSTING_SETTINGS,
    QUICK,
    ConsumptionModel,
    with_train_test_split,
)
from fleetgauge.queries import consumption
from fleetgauge.schema import LITERS
from fleetgauge.sources.tables import read_log
from tests.support import assert_same_rows


def test_learning_curves_share_single_scan_of_training_data(
    spark, small_dir, tmp_path, monkeypatch
):
    shutil.copy(f"{small_dir}/fuel_log.parquet", tmp_path)
    log_df = read_log(spark, str(tmp_path))
    full_settings, quick_settings = (
        dataclasses.replace(settings, trees=3)
        for settings in (DEFAULT_BOOSTING_SETTINGS, QUICK)
    )
    expected = [
        (name, *row)
        for name, settings in (("full", full_settings), ("quick", quick_settings))
        for row in ConsumptionModel.fit(log_df, settings)
        .learning_curve(log_df)
        .collect()
    ]
    rows_read = spark.sparkContext.accumulator(0)
    original_value_blocks = boosting._value_blocks

    def count_rows(block):
        rows_read.add(block.shape[1])
        return block

    monkeypatch.setattr(
        boosting, "_value_blocks", lambda df: original_value_blocks(df).map(count_rows)
    )
    monkeypatch.setattr(consumption, "QUICK", quick_settings)
    patched_train = functools.partial(
        consumption_job.train_consumption, settings=full_settings
    )
    monkeypatch.setattr(consumption_job, "train_consumption", patched_train)
    assert_same_rows(
        consumption.consumption_learning_curves(spark, str(tmp_path)), expected
    )
    assert (
        rows_read.value
        == with_train_test_split(log_df)
        .filter(f"NOT is_test AND {LITERS} IS NOT NULL")
        .count()
    )
