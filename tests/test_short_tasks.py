from pyspark import cloudpickle

from fleetgauge.models import boosting
from fleetgauge.models.boosting import BoostedTrees, BoostingSettings


def test_tree_level_tasks_do_not_serialize_code_objects(spark, monkeypatch):
    pickled_tasks = []
    original_collect = boosting._collected

    def collect_spy(results, merge):
        pickled_tasks.append(cloudpickle.dumps(results.func))
        return original_collect(results, merge)

    monkeypatch.setattr(boosting, "_collected", collect_spy)
    train_df = spark.range(0, 1000, numPartitions=2).selectExpr(
        "double(id) AS label", "double(id) AS x"
    )
    BoostedTrees.fit(train_df, BoostingSettings(trees=2, max_depth=2))
    _, *level_tasks = pickled_tasks
    assert len(level_tasks) == 4 and not any(
        b"CodeType" in task for task in level_tasks
    )
