import numpy as np
import pyarrow as pa

from fleetgauge.models.boosting import BoostedTrees
from fleetgauge.models.regression_tree import Tree


def test_identical_splits_are_evaluated_once_across_trees(monkeypatch):
    split_masks, original_packbits = [], np.packbits
    monkeypatch.setattr(
        np,
        "packbits",
        lambda mask, **kwargs: split_masks.append(mask)
        or original_packbits(mask, **kwargs),
    )
    model = BoostedTrees(
        [[0.5, 1.5]],
        1.0,
        [Tree([[(0, 0, split_bin, 1.0)]], [1.0, 3.0]) for split_bin in (0, 1)] * 10,
    )
    assert sum(model._steps(pa.array([[0.0], [1.0], [2.0]]))).tolist() == [20, 40, 60]
    assert len(split_masks) == 2
