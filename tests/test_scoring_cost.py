import numpy as np
import pandas as pd

from meterwise.models import trees


def test_predictor_preprocesses_nodes_once_and_handles_any_batch_size(monkeypatch):
    monkeypatch.setattr(trees, "_ROUTED_ROWS", 70)
    stumps = [
        (0, 0, 0.5, 1, 2, 0.0),
        (1, 0, 0.0, 1, 1, 1.0),
        (1, 0, 0.0, 2, 2, 2.0),
        (0, 1, 0.2, 4, 5, 0.0),
        (1, 0, 0.0, 4, 4, 10.0),
        (1, 0, 0.0, 5, 5, 20.0),
    ]
    columns = ["level", "feature", "threshold", "left", "right", "value"]
    nodes = pd.DataFrame(stumps, columns=columns)
    predict = trees.make_predictor(nodes)
    nodes.drop(columns=columns, inplace=True)
    for n_rows in (0, 3, 200):
        x = np.random.default_rng(n_rows).random((n_rows, 2))
        np.testing.assert_array_equal(predict(x), 11 + (x > [0.5, 0.2]) @ [1, 10])
