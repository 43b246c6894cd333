"""Tokens and decoded texts against the ``tokenizers`` library."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_documents_encode_and_decode_like_the_library(odd_docs, odd_texts, no_docs, library):
    vocabulary = bpe.read_vocabulary(PATH)
    rows = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    once = bpe.encode(odd_docs, vocabulary, decoded=True).select("token_ids", "decoded").collect()
    assert sorted(map(tuple, once)) == sorted((r.token_ids, r.decoded) for r in rows)
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).count() == 0


def test_random_strings(library):
    search, rng = bpe.TokenSearch(json.loads(bpe.read_vocabulary(PATH))), random.Random(1)
    pool = "aab'sdlltvemre ΣσςİıßŒœéè́̈Å日本語٣४½²\x1c\x1f\x85\xa0 ​　🙂👍🏽!!??\x00\x07ǅẞ"
    for _ in range(5_000):
        text = "".join(rng.choices(pool, k=rng.randint(0, 14))) + rng.choice(["", "aaaaaaa", "<|endoftext|>", "it's", "nnnn!"])
        assert np.frombuffer(search.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids, text
