"""License detection by ordered signature rules.

Rules are regular expressions over a text's normalised words, compiled from the
table of licenses below. A keyword prefilter leaves most texts and most rules
out. Where detections overlap, the rule of higher priority wins, and a
detection inside a longer one is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.common import ship_package, text_slices, with_columns

#: Phrases that always count, wherever their words stand one after another.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label: (names as written in prose, most specific first; identifiers of the SPDX list; address parts)
LICENSES = {
    "mit": (["mit licen[sc]e", "mit x11 licen[sc]e", "expat licen[sc]e"], ["mit"], ["opensource org licenses mit"]),
    "mit-0": (["mit no attribution"], ["mit 0"], ["opensource org licenses mit 0"]),
    "apache-2": (["apache licen[sc]e (?:version )?(?:v )?2(?: 0)?", "apache 2 0 licen[sc]e", "asl 2 0"], ["apache 2 0"], ["apache org licenses license 2 0"]),
    "apache-1.1": (["apache (?:software )?licen[sc]e (?:version )?1 1"], ["apache 1 1"], ["apache org licenses license 1 1"]),
    "bsd-2-clause": (["(?:simplified|freebsd|2 clause|two clause) bsd licen[sc]e", "bsd 2 clause licen[sc]e"], ["bsd 2 clause"], ["opensource org licenses bsd 2 clause"]),
    "bsd-3-clause": (["(?:new|modified|revised|3 clause|three clause) bsd licen[sc]e", "bsd 3 clause licen[sc]e"], ["bsd 3 clause"], ["opensource org licenses bsd 3 clause"]),
    "bsd-4-clause": (["(?:original|4 clause|four clause) bsd licen[sc]e"], ["bsd 4 clause"], []),
    "0bsd": (["zero clause bsd licen[sc]e", "bsd zero clause licen[sc]e"], ["0bsd"], ["opensource org licenses 0bsd"]),
    "isc": (["isc licen[sc]e"], ["isc"], ["opensource org licenses isc"]),
    "gpl-2": (["gnu general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )2(?: 0)?", "gpl ?v ?2", "gplv2"], ["gpl 2 0(?: only| or later)?"], ["gnu org licenses (?:old licenses )?gpl 2 0"]),
    "gpl-3": (["gnu general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )3(?: 0)?", "gpl ?v ?3", "gplv3"], ["gpl 3 0(?: only| or later)?"], ["gnu org licenses gpl 3 0"]),
    "lgpl-2.1": (["gnu (?:lesser|library) general public licen[sc]e (?:version |v )2 1", "lgplv2 1"], ["lgpl 2 1(?: only| or later)?"], ["gnu org licenses (?:old licenses )?lgpl 2 1"]),
    "lgpl-3": (["gnu lesser general public licen[sc]e (?:version |v )3(?: 0)?", "lgplv3"], ["lgpl 3 0(?: only| or later)?"], ["gnu org licenses lgpl 3 0"]),
    "agpl-3": (["gnu affero general public licen[sc]e(?: (?:version |v )3(?: 0)?)?", "agplv3"], ["agpl 3 0(?: only| or later)?"], ["gnu org licenses agpl(?: 3 0)?"]),
    "gfdl": (["gnu free documentation licen[sc]e(?: version 1 [123])?"], ["gfdl 1 [123](?: only| or later)?"], ["gnu org licenses fdl(?: 1 [123])?"]),
    "mpl-2": (["mozilla public licen[sc]e (?:version |v )?2(?: 0)?"], ["mpl 2 0"], ["mozilla org mpl 2 0"]),
    "mpl-1.1": (["mozilla public licen[sc]e (?:version |v )?1 1"], ["mpl 1 1"], ["mozilla org mpl 1 1"]),
    "epl-2": (["eclipse public licen[sc]e (?:version |v )?2(?: 0)?"], ["epl 2 0"], ["eclipse org legal epl 2 0"]),
    "epl-1": (["eclipse public licen[sc]e (?:version |v )?1(?: 0)?"], ["epl 1 0"], ["eclipse org legal epl v10"]),
    "cddl": (["common development and distribution licen[sc]e"], ["cddl 1 [01]"], ["opensource org licenses cddl"]),
    "eupl": (["european union public licen[sc]e"], ["eupl 1 [12]"], ["joinup ec europa eu (?:[a-z0-9]+ ){0,9}eupl"]),
    "artistic-2": (["artistic licen[sc]e 2(?: 0)?"], ["artistic 2 0"], ["opensource org licenses artistic 2 0"]),
    "bsl-1": (["boost software licen[sc]e"], ["bsl 1 0"], ["boost org license 1 0"]),
    "zlib": (["zlib licen[sc]e"], ["zlib"], ["opensource org licenses zlib"]),
    "unlicense": (["the unlicense"], ["unlicense"], ["unlicense org"]),
    "wtfpl": (["do what the fuck you want to public licen[sc]e"], ["wtfpl"], ["wtfpl net"]),
    "ofl-1.1": (["sil open font licen[sc]e"], ["ofl 1 1"], ["scripts sil org ofl"]),
    "odbl": (["open (?:data commons open )?database licen[sc]e"], ["odbl 1 0"], ["opendatacommons org licenses odbl"]),
    "odc-by": (["open data commons attribution licen[sc]e"], ["odc by 1 0"], ["opendatacommons org licenses by"]),
    "postgresql": (["postgresql licen[sc]e"], ["postgresql"], ["opensource org licenses postgresql"]),
    "python-2": (["python software foundation licen[sc]e"], ["psf 2 0", "python 2 0"], ["python org psf license"]),
    "cc0": (["creative commons zero", "cc0(?: 1 0)?(?: universal)?"], ["cc0 1 0"], ["creativecommons org publicdomain zero"]),
    "cc-by": (["creative commons attribution(?: [1-4] [05])?(?: international)?", "cc by(?: [1-4] [05])?"], ["cc by [1-4] [05]"], ["creativecommons org licenses by"]),
    "cc-by-sa": (["creative commons attribution share ?alike", "cc by sa"], ["cc by sa [1-4] [05]"], ["creativecommons org licenses by sa"]),
    "cc-by-nd": (["creative commons attribution no ?deriv(?:ative)?s", "cc by nd"], ["cc by nd [1-4] [05]"], ["creativecommons org licenses by nd"]),
    "cc-by-nc": (["creative commons attribution non ?commercial", "cc by nc"], ["cc by nc [1-4] [05]"], ["creativecommons org licenses by nc"]),
    "cc-by-nc-sa": (["creative commons attribution non ?commercial share ?alike", "cc by nc sa"], ["cc by nc sa [1-4] [05]"], ["creativecommons org licenses by nc sa"]),
    "cc-by-nc-nd": (["creative commons attribution non ?commercial no ?deriv(?:ative)?s", "cc by nc nd"], ["cc by nc nd [1-4] [05]"], ["creativecommons org licenses by nc nd"]),
    "all-rights-reserved": (["all rights reserved", "tous droits réservés", "alle rechte vorbehalten", "todos los derechos reservados"], [], []),
    "public-domain": (["(?:released|dedicated|placed) (?:in|in ?to|to) the public domain"], [], []),
}

#: Sentences in which a license's name is a grant, by how sure they make it.
GRANTS = (
    (r"(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?{}", 0.95),
    (r"(?:subject to|governed by|covered by|in accordance with) (?:the )?(?:terms of )?(?:the )?{}", 0.9),
)

#: A text without any of these words holds none of the names, identifiers or addresses.
KEYWORDS = ("licen", "gpl", " apache ", " asl ", " mit no attribution ", " cc by ", " cc0 ", "creative", " reserved ", " réservés ",
            " vorbehalten ", " reservados ", " public domain ", " spdx ", " opensource org ", " opendatacommons org ", "mozilla org",
            "eclipse org", "scripts sil org", " wtfpl net ", " joinup ec ")


class Rule(NamedTuple):
    """``keyword`` is a literal that every match holds, so that its absence rules the pattern out."""

    priority: int
    label: str
    keyword: str
    pattern: re.Pattern
    score: float


def literal(pattern: str) -> str:
    """The longest plain run of letters, digits and spaces that every match of ``pattern`` holds."""
    plain = re.sub(r"\(\?:[^()]*(?:\([^()]*\)[^()]*)*\)\??|\[[^]]*\][*?]?|\w?[?*]", "\0", pattern)
    return max(plain.split("\0"), key=len).strip(" ")


def compile_rules() -> list[Rule]:
    """Several rules per license, in order of priority: base phrases, tags, grants, addresses, plain names."""
    def rule(priority: int, label: str, pattern: str, score: float, sentence: str = "{}") -> Rule:
        return Rule(priority, label, literal(pattern), re.compile(rf"(?<= ){sentence.format(f'(?:{pattern})')}(?= )"), score)

    rules = [rule(0, label, phrase, 1.0) for phrase, label in PHRASES.items()]
    for label, (names, tags, addresses) in LICENSES.items():
        rules += [rule(1, label, f"spdx license identifier {tag}", 1.0) for tag in tags]
        rules += [rule(2 + i, label, name, score, grant) for name in names for i, (grant, score) in enumerate(GRANTS)]
        rules += [rule(4, label, address, 0.9) for address in addresses]
        rules += [rule(5, label, name, 0.7) for name in names]
    return sorted(rules, key=lambda r: r.priority)


class Detection(NamedTuple):
    start: int
    end: int
    priority: int
    label: str
    score: float


def resolve(found: list[Detection]) -> list[Detection]:
    """Drop detections that lie inside a longer one, then those that cross one of higher priority.

    Base phrases (priority 0) always stay. Of two with the same span, the one
    of higher priority stays, then the first label.
    """
    kept: list[Detection] = []
    reach = -1
    # By start, the longer first: what starts no later and ends no earlier has been seen.
    for d in sorted(found, key=lambda d: (d.start, -d.end, d.priority, d.label)):
        if d.priority == 0 or d.end > reach:
            kept.append(d)
        reach = max(reach, d.end)
    starts = [d.start for d in kept]
    longest = max((d.end - d.start for d in kept), default=0)

    def crossed(d: Detection) -> bool:
        near = kept[bisect_right(starts, d.start - longest):bisect_left(starts, d.end)]
        return any(k.priority < d.priority and k.end > d.start and k.end - k.start >= d.end - d.start for k in near)

    return [d for d in kept if d.priority == 0 or not crossed(d)]


@lru_cache(maxsize=1)
def rules_in_order() -> list[Rule]:
    return compile_rules()


#: A-Z become lower case, other ASCII characters that are not letters or digits become spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def scan(text: str) -> tuple[int, list[Detection]]:
    """Number of words, and the resolved detections with word positions from 0 (end exclusive)."""
    found_words = text.encode("utf-8", "surrogatepass").translate(NORMAL).split(b" ")
    found_words = [w for w in found_words if w]
    lowered = f" {b' '.join(found_words).decode('utf-8', 'surrogatepass')} "
    if not any(k in lowered for k in KEYWORDS):
        return len(found_words), []
    found = []
    spaces = [i for i, c in enumerate(lowered) if c == " "]
    for rule in rules_in_order():
        if rule.keyword in lowered:
            at = 0
            while match := rule.pattern.search(lowered, at):
                start = bisect_left(spaces, match.start()) - 1
                found.append(Detection(start, start + match.group().count(" ") + 1, rule.priority, rule.label, rule.score))
                at = match.start() + 1
    return len(found_words), resolve(found)


DETECTION = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                          T.StructField("priority", T.IntegerType()), T.StructField("label", T.StringType()),
                          T.StructField("score", T.DoubleType())])


def detect_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``detections`` (start, end, priority, label, score) to every row.

    Words are runs of ASCII letters and digits and of any other non-ASCII
    character, lower-cased from A to Z. Null and empty texts have no words and
    no detections. Input columns of these names are replaced.
    """
    docs = docs.drop("n_words", "detections")
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("priority", pa.int32()),
                               ("label", pa.string()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = [scan(t or "") for t in batch.column(text).to_pylist()]
            yield with_columns(batch, n_words=pa.array([n for n, _ in found], pa.int64()),
                               detections=pa.array([[d._asdict() for d in ds] for _, ds in found], kind))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("n_words", T.LongType()),
                                              T.StructField("detections", T.ArrayType(DETECTION))]))
