import numpy as np
import pytest

from meterwise.models.routing import TreeRouter


def make_random_trees(rng, n_trees: int, depth: int) -> tuple[np.ndarray, ...]:
    """Build random unbalanced trees on three features, each with a full-depth leftmost path."""
    nodes = []

    def add_subtree(level: int, is_leftmost: bool) -> int:
        node_id = len(nodes)
        nodes.append(
            [level, rng.integers(3), rng.choice([*range(6), np.inf]), [node_id] * 2]
        )
        if level < depth and (is_leftmost or rng.random() < 0.85):
            nodes[node_id][3] = [
                add_subtree(level + 1, is_leftmost),
                add_subtree(level + 1, False),
            ]
        return node_id

    for _ in range(n_trees):
        add_subtree(0, True)
    return tuple(map(np.array, zip(*nodes)))


@pytest.mark.parametrize("depth", [0, 1, 8, 11])
@pytest.mark.parametrize("n_rows", [0, 1, 64, 203])
def test_leaf_assignments_match_naive_traversal(depth, n_rows):
    rng = np.random.default_rng(depth)
    level, feature, threshold, children = trees = make_random_trees(rng, 4, depth)
    columns = rng.choice([*range(7), np.nan], (3, n_rows))

    def find_leaf(node: int, row: np.ndarray) -> int:
        for _ in range(depth):
            node = children[node, int(row[feature[node]] > threshold[node])]
        return node

    expected = [
        [find_leaf(root, row) for row in columns.T]
        for root in np.flatnonzero(level == 0)
    ]
    assert [list(leaves) for leaves in TreeRouter(*trees).leaves(columns)] == expected
