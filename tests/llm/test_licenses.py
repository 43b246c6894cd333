import re

from cohortlens.llm import licenses


def test_base_phrases_are_found_where_their_words_stand(odd_docs, odd_texts, no_docs, spark):
    # Sentences made up for the test.
    extra = [(50, "Apache License, Version 2.0; under the MIT-license, cc by nc CC-BY-NC-SA"), (51, "commit licenses, under the mit licenses"),
             (52, "under the mit license under the mit license " * 3)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    for row in licenses.detect_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text or ""))
        assert row.n_words == len(words)
        places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        assert sorted((d.start, d.label) for d in row.detections if d.priority == 0) == places
    assert licenses.detect_licenses(no_docs).count() == 0


def test_priority_and_containment():
    def labels(text):
        return [d.label for d in licenses.scan(text)[1] if d.priority]

    assert len(licenses.compile_rules()) > 200
    assert labels("licensed under the GNU General Public License version 3") == ["gpl-3"]
    assert labels("SPDX-License-Identifier: BSD-3-Clause") == ["bsd-3-clause"]
    assert labels("Creative Commons Attribution NonCommercial ShareAlike") == ["cc-by-nc-sa"]
    assert labels("the committee mitigated it with a license plate") == []


def test_every_rule_passes_the_keyword_prefilter():
    for rule in licenses.compile_rules():
        assert rule.keyword and any(k.strip() in f" {rule.keyword} " for k in licenses.KEYWORDS), rule.pattern.pattern


def test_many_mentions_in_one_text():
    words, found = licenses.scan("licensed under the MIT license, apache license version 2.0; cc by nc 4.0. " * 10_000)
    assert words == 150_000 and len([d for d in found if d.priority == 0]) == 30_000
