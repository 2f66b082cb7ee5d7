"""Test tree traversal with categorical splits."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from lotwise.modeling import trees


def test_categorical_feature_is_encoded_once_for_all_trees(monkeypatch):
    nodes = []
    for tree_id, categories in enumerate([[3.0, np.nan], [0.0, 3.0], []]):
        base_node = {"tree_id": tree_id, "threshold": 0.0, "node_value": 0.0}
        nodes.append(
            {
                **base_node,
                "node_no": 1,
                "feature_name": "kind",
                "categories": categories,
            }
        )
        nodes.append({**base_node, "node_no": 3, "node_value": 10.0**tree_id})
    forest = trees._flatten_trees(
        pa.Table.from_pylist(nodes, trees.NODE_SCHEMA), ["kind"]
    )

    level_codes_spy = Mock(wraps=trees._level_codes)
    monkeypatch.setattr(trees, "_level_codes", level_codes_spy)
    features = np.array([[3.0, np.nan, -0.0, 2.0, 99.0, -np.inf], np.zeros(6)])
    assert trees._sum_tree_predictions(*forest, features, [np.arange(2)]).tolist() == [
        [11, 1, 10, 0, 0, 0]
    ]
    assert level_codes_spy.call_count == 1
