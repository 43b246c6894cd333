import os

import numpy as np
from tokenizers import Tokenizer

from cohortlens.llm import spans

FOLDER = os.environ["TOKENIZER_DIR"]


def test_spans_and_totals_match_the_library(odd_docs, odd_texts, no_docs):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    ranks = spans.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    rows = spans.section_tokens(odd_docs, ranks).collect()
    texts = {}
    for key, text in odd_texts:
        texts.setdefault(key, []).append(text or "")
    for key, same in texts.items():
        own = [r for r in rows if r.doc_id == key]
        assert len(own) == sum(t.count("\n") + 1 for t in same)
        assert sum(r.n_tokens for r in own) == sum(len(library.encode(t, add_special_tokens=False).ids) for t in same)
    assert spans.section_tokens(no_docs, ranks).count() == 0
    for text in ("plain words here", "日本語 🙂 é\n\nx"):
        starts, ends = spans.token_spans(text, ranks)
        assert starts[0] == 0 and ends[-1] == len(text) and (starts < ends).all() and (starts[1:] <= ends[:-1]).all()


def test_crossing_tokens_go_to_the_section_with_most_of_them():
    owner, crossing = spans.allocate(np.array([0, 3, 8, 12]), np.array([3, 8, 12, 14]), np.array([0, 5, 10]), np.array([5, 10, 12]))
    assert owner.tolist() == [0, 1, 1, -1] and crossing.tolist() == [False, True, True, False]


def test_very_long_white_space():
    ranks = spans.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    encoding, _ = spans.encoder(ranks)
    for run in (" " * 1_500, " \n\t" * 700, "\n" * 1_000):
        for text in (run, f"a{run}", f"a{run}b", f"{run}　é"):
            assert spans.encode(text, encoding) == encoding.encode_ordinary(text)
    starts, ends = spans.token_spans("a" + " " * 1_000_000 + "b", ranks)
    assert ends[-1] == 1_000_002
