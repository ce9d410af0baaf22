import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillwatch.llm.packing import byte_level_encoder, pack_documents, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizer_library():
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\r\n", "\t", "don't", "IT'S", "word", "é", "中文", "\U0001f600", "123", "<|endoftext|>",
             "...", "\u00a0", "\x1c", "\u0301", "_", "²"]
    library, encode = Tokenizer.from_file(PATH), byte_level_encoder(open(PATH, encoding="utf-8").read())
    for text in ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)] + [" " * 20000, "a" * 20000]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text[:100]


@pytest.mark.parametrize("top", [3, 40, 100])
def test_plans_use_every_piece_once_and_few_sequences(top):
    rng = random.Random(top)
    lengths = [rng.randrange(1, top + 1) for _ in range(2000)]
    plan = plan_sequences(Counter(lengths), 100)
    used = Counter()
    for filling, times in plan:
        assert sum(filling) <= 100
        used.update({length: n * times for length, n in Counter(filling).items()})
    assert used == Counter(lengths)
    assert sum(times for _, times in plan) <= -(-sum(lengths) // 100) * 1.02 + 1


def test_two_smaller_pieces_replace_one_that_leaves_a_gap():
    # Greedy filling gives 6 + 3 with one place lost; 2 + 2 fill it.
    assert plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == ((6, 2, 2), 1)


def test_packed_documents_hold_all_tokens_without_overlap(odd_docs):
    library = Tokenizer.from_file(PATH)
    got = pack_documents(odd_docs, PATH, capacity=64, with_ids=True).collect()
    ids = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [0] for r in odd_docs.collect()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        assert list(r.ids) == ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for placed in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 64
    for doc_id, own in pieces.items():
        own = sorted(set(own))
        assert [p for p, *_ in own] == list(range(len(own)))
        assert sum(n for *_, n in own) == len(ids[doc_id]) and all(n == 64 for *_, n in own[1:])
    assert len(got) == sum(max(1, -(-len(ids[r.doc_id]) // 64)) for r in odd_docs.collect())


def test_no_documents(no_docs):
    assert pack_documents(no_docs, PATH).count() == 0
