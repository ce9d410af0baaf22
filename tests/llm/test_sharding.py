import zlib
from collections import Counter

import numpy as np
import pytest

from tillwatch.llm.sharding import RowShuffle, shuffle_into_shards


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_the_shuffle_is_a_permutation_and_can_be_reversed(rows):
    shuffle = RowShuffle(rows, seed=3)
    places = shuffle.place(np.arange(rows))
    assert sorted(places) == list(range(rows))
    assert (shuffle.row_at(places) == np.arange(rows)).all()


def test_neighbours_are_spread_and_seeds_differ():
    places = RowShuffle(100_000).place(np.arange(100_000))
    assert abs(np.corrcoef(places[:-1], places[1:])[0, 1]) < 0.02
    assert (places != RowShuffle(100_000, seed=1).place(np.arange(100_000))).mean() > 0.99


def test_shards_are_gapless_and_level(odd_docs):
    got = shuffle_into_shards(odd_docs, shards=4).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len(t) + 1, zlib.crc32(t)) for i, t in texts)
    by_shard = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, shuffle_into_shards(odd_docs.repartition(5), 4).collect()), key=str)


def test_no_documents(no_docs):
    assert shuffle_into_shards(no_docs).count() == 0
