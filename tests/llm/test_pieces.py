"""Tokens, spans, decoded and normalised texts against the ``sentencepiece`` library."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from cohortlens.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
POOL = ["a", "b", " ", "  ", "▁", "é", "é", "日", "本", "🙂", "\t", "\n", "\x00", "�", "the ", "tion", "Straße", "…", "½", "①", "ﬁ", "　",
        "<s>", "<0x41>", "<unk>", "!", "..", "1", "23", "​", "\xa0", "ꙮ", "ｱ", "ﾞ", "í", "က"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def random_texts(count):
    rng = random.Random(3)
    return ["".join(rng.choices(POOL, k=rng.randint(0, 25))) for _ in range(count)]


def byte_spans(library, text):
    return [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]


def test_random_texts(library):
    encoder = pieces.encoder(pieces.read_model(PATH))
    for text in [*random_texts(4_000), "x" * 50_000, "ab" * 20_000 + " " * 5_000]:
        ids, borders = encoder.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert list(zip(borders, borders[1:])) == byte_spans(library, text), text
        assert encoder.decode(ids.tolist()) == library.decode(ids.tolist()), text


def test_random_tokens(library):
    encoder, rng = pieces.encoder(pieces.read_model(PATH)), random.Random(4)
    for _ in range(3_000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, 32_000), 259]) for _ in range(rng.randint(1, 6))]
        assert encoder.decode(ids) == library.decode(ids), ids


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("trim", [False, True])
def test_character_maps(rule, trim):
    """The maps that the library compiles for its own rules."""
    theirs = sentencepiece.SentencePieceNormalizer(rule_name=rule, escape_whitespaces=True, remove_extra_whitespaces=trim, add_dummy_prefix=True)
    spec = sentencepiece_model_pb2.ModelProto.FromString(theirs.serialized_model_proto()).normalizer_spec
    ours = pieces.Normaliser(spec)
    for text in random_texts(1_500):
        normalised, source = ours(text.encode())
        expected, offsets = theirs.normalize(text, with_offsets=True)
        assert normalised.decode() == expected, text
        starts = [source[len(expected[:i].encode())] for i in range(len(expected) + 1)]
        assert starts == [len(text[:i].encode()) for i in offsets], text


def test_documents(odd_docs, odd_texts, no_docs, library):
    model = pieces.read_model(PATH)
    docs = odd_docs.withColumnsRenamed({"shard": "piece_ids", "record": "piece_text"})
    rows = pieces.encode(docs, model, decoded=True).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = row.text or ""
        assert row.piece_ids == library.encode(text)
        assert row.piece_text == library.decode(row.piece_ids)
        assert list(zip(row.piece_borders, row.piece_borders[1:])) == byte_spans(library, text)
    again = pieces.decode(pieces.encode(docs, model, spans=False), model)
    assert sorted(r.piece_text for r in again.collect()) == sorted(r.piece_text for r in rows)
    assert pieces.decode(pieces.encode(no_docs, model), model).count() == 0
