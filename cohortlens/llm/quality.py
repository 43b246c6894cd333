"""Quality rules: one table of thresholds compiled into one projection.

``measures`` turns a text into counts with built-in functions only; ``judge``
compiles ``RULES`` into one Boolean expression per rule over those counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import WORD, let, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "as", "on", "be", "this", "are",
    "der", "die", "das", "und", "ist", "nicht", "von", "mit", "zu", "den", "auf", "ein", "eine", "als", "für",
    "le", "la", "les", "et", "des", "que", "qui", "un", "une", "dans", "pour", "est", "du", "de", "par",
    "el", "los", "las", "y", "en", "por", "con", "para", "una", "se", "del", "no", "su", "al",
)


class Rule(NamedTuple):
    """A document passes when ``low <= part / whole <= high``; an open end is None.

    ``part`` and ``whole`` are measures. Texts of fewer than ``from_words`` words
    are too short for the ratio and pass.
    """

    name: str
    part: str
    whole: str
    low: float | None
    high: float | None
    from_words: int = 0


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("exclamations", "n_exclamations", "n_words", None, 0.2),
    Rule("stop_words", "n_stop_words", "n_words", 0.01, None, 100),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", None, 0.3),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", None, 0.3, 50),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", None, 0.9, 50),
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def repeated_window_words(tokens: Column, width: int = WINDOW) -> Column:
    """Number of words inside ``width``-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash. Sorting them by (hash, position)
    puts equal ones side by side, so the work is n log n in the text's length.
    """
    def windows(hashes: Column) -> Column:
        return F.slice(F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width)))),
                       F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0)))

    def repeated(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        starts = let(ordered, lambda pairs: F.filter(pairs, lambda p, i: (
            F.coalesce(p["g"] == F.get(pairs, i - 1)["g"], F.lit(False))
            | F.coalesce(p["g"] == F.get(pairs, i + 1)["g"], F.lit(False)))))
        return let(F.sort_array(F.transform(starts, lambda p: p["i"])), covered)

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), lambda grams: F.when(
        F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(repeated(grams)))).cast("long")


def measures(text: Column) -> Column:
    """All counts of one text as a struct. Null and empty texts give zeros."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long").alias

    def of_lines(lines: Column) -> Column:
        def matching(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern))).cast("long")

        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                        matching(r"(\.\.\.|…)\s*$").alias("n_ellipsis_lines"),
                        matching(r"^\s*[-*•]\s").alias("n_bullet_lines"))

    def of_words(tokens: Column) -> Column:
        return F.struct(F.size(tokens).cast("long").alias("n_words"),
                        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
                        F.size(F.filter(tokens, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
                        repeated_window_words(tokens).alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    of_text = F.struct(let(words(text), of_words).alias("w"), let(lines, of_lines).alias("l"))
    return let(of_text, lambda t: F.struct(
        *[t["w"][m].alias(m) for m in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")],
        *[t["l"][m].alias(m) for m in ("n_lines", "n_dup_lines", "n_ellipsis_lines", "n_bullet_lines")],
        count(SYMBOLS)("n_symbols"), count("!")("n_exclamations")))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words",
            "n_exclamations", "n_lines", "n_ellipsis_lines", "n_bullet_lines")


def failed(rule: Rule, found: Column) -> Column:
    value = F.try_divide(found[rule.part], found[rule.whole])
    inside = F.lit(True) if rule.low is None else value >= rule.low
    inside = inside if rule.high is None else inside & (value <= rule.high)
    return ~F.coalesce(inside, F.lit(True)) & (found["n_words"] >= rule.from_words)


def verdict(found: Column, rules: tuple[Rule, ...]) -> Column:
    """The measures with the outcome of all rules: one struct, so that its user computes the measures once."""
    base = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    names = F.array_compact(F.array(*[F.when(failed(r, found), F.lit(r.name)) for r in rules]))
    return let(F.struct(base.alias("base"), names.alias("names")), lambda v: F.struct(
        *[found[m].alias(m) for m in MEASURES], v["base"].alias("base_failed"), v["names"].alias("failed_rules"),
        (~v["base"] & (F.size(v["names"]) == 0)).alias("kept")))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept`` to every row.

    ``base_failed``: fewer than 10 words, or over 20 % of the words lie in
    repeated 5-word windows. ``kept``: neither that nor any rule failed.
    Null texts count as empty and fail. Repeated rows are judged alike; an empty
    table gives an empty result. Input columns named like an output column
    are replaced. Extra columns pass through.
    """
    added = (*MEASURES, "base_failed", "failed_rules", "kept")
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    judged = let(measures(F.col(f"`{text}`")), lambda found: verdict(found, rules))
    return docs.select(*rest, judged.alias("__judged")).select(*rest, "__judged.*")
