import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from martkeeper.llm.tiles import find_component_leaders, assign_tiles
from tests.llm.support import connected_component_labels
from tests.support import table


def test_tiles_have_bounded_size_and_cover_each_unsettled_pair_once(spark):
    members = [(0, member_id, 1, member_id >= 60) for member_id in range(400)] + [
        (1, 0, 1, False),
        (2, 0, 1, True),
        (2, 1, 1, True),
    ]
    members += [(3, 0, 10_000, False), (3, 1, 10_000, False)]
    ids_by_tile_and_side = defaultdict(lambda: defaultdict(list))
    members_df = table(
        spark, "bucket int, id int, weight int, settled boolean", members
    )
    for row in assign_tiles(members_df, ["bucket"], 20).collect():
        ids_by_tile_and_side[row.bucket, row.tile][row.side].append(row.id)

    pair_counts = Counter(
        (bucket, *sorted(pair))
        for (bucket, _), tile in ids_by_tile_and_side.items()
        for pair in [*combinations(tile[0], 2), *product(tile[-1], tile[1])]
    )
    assert pair_counts == Counter(
        [(3, 0, 1), *((0, a, b) for a, b in combinations(range(400), 2) if a < 60)]
    )
    assert (
        max(sum(map(len, tile.values())) for tile in ids_by_tile_and_side.values()) < 70
    )


@pytest.mark.parametrize("shape", [(60, 60), (25, 35)])
def test_leader_is_min_id_in_connected_component(shape):
    ids = np.array(random.Random(1).sample(range(60), 60))
    adjacency = np.random.default_rng(1).random(shape) < 50 / np.prod(shape)
    component_labels = connected_component_labels(
        60, [(ids[a], ids[b - shape[1]]) for a, b in zip(*np.nonzero(adjacency))]
    )
    assert find_component_leaders(ids, adjacency).tolist() == [
        component_labels[node_id] for node_id in ids
    ]
