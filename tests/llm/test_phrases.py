"""Collocations against a plain count over the same texts."""

import random
import re
from collections import Counter

from cohortlens.llm import phrases


def plain(rows, min_count, top=phrases.TOP, longest=4):
    f, n = Counter(), Counter()
    for text, lang in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    covered = Counter()
    for (lang, words), a in f.items():
        if len(words) < 2 or a < min_count:
            continue
        cuts = [(phrases.SCORE_UNIT * a // (f[lang, words[:k]] + f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang, words] = (a, f[lang, words[:k]], f[lang, words[k:]], n[lang], score)
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = lang, words[i:i + size]
                covered[part] = max(covered[part], a)
    out = []
    for lang in n:
        left = [(-v[4], -v[0], " ".join(w).encode(), v) for (of, w), v in found.items() if of == lang and covered[of, w] * 100 < 80 * v[0]]
        out += [(lang, rank, phrase.decode(), *v) for rank, (*_, phrase, v) in enumerate(sorted(left)[:top], 1)]
    return sorted(out)


def test_equal_to_a_plain_count(spark):
    # Made-up texts: few words, so that phrases repeat, with pieces, tabs, capitals and unusual characters.
    rng = random.Random(5)
    words = ["New", "york", "new", "the", "Ünï", "日本", "x\x00y", "of", "city", "a\xa0b"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", " "]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None]))
            for _ in range(150)]
    rows += [("new york city hall " * 9, "en")] * 3 + [(None, "en"), ("", "fr"), (" . , ", None), ("one " * 50_000, "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    got = sorted(map(tuple, phrases.collocations(docs, min_count=5).collect()))
    assert got == plain(rows, 5)
    assert len(got) > 100
    assert phrases.collocations(docs, min_count=5, top=3).count() == sum(r[1] <= 3 for r in got)


def test_odd_documents(odd_docs, no_docs, odd_texts):
    got = phrases.collocations(odd_docs, min_count=2)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    langs = ["en" if i % 3 else None for i in range(len(odd_texts))]
    assert sorted(map(tuple, got.collect())) == plain([(t, lang) for (_, t), lang in zip(odd_texts, langs)], 2)
    assert phrases.collocations(no_docs).count() == 0
