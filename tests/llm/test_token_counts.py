import os
import random

from tokenizers import Tokenizer

from tillwatch.llm.token_counts import count_document_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_tokenizer_library(spark, odd_docs, no_docs):
    rng = random.Random(6)
    parts = [" ", "\n", "\x0b", "\x1c", "\x85", "\u00a0", "don't", "IT'S", "'", "s", "e", "\u0301", "İ", "中文", "42", "²",
             "<|endoftext|>", "<|STARTOFTEXT|>", "#!", "\u2028"]
    made = [(100 + i, "".join(rng.choices(parts, k=rng.randrange(25))), "") for i in range(300)]
    docs = odd_docs.union(spark.createDataFrame(made, odd_docs.schema))
    texts, library = {r.doc_id: r.text or "" for r in docs.collect()}, Tokenizer.from_file(PATH)
    got = count_document_tokens(docs, PATH, limit=20).collect()
    assert len(got) == docs.count()
    for r in got:
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 20), texts[r.doc_id]
    assert count_document_tokens(no_docs, PATH).count() == 0
