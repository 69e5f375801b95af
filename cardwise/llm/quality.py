"""Quality rules: one projection of text ratios against a table of thresholds.

Each rule names a measure and the range in which a good text lies. The table
compiles into plain column expressions, so a whole corpus is judged in one
pass of the scan: no shuffle and no user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.common import SPACES, WORD, let

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "ist",
    "de", "la", "le", "et", "les", "des", "en", "un", "que",
    "el", "los", "y", "las", "con",
)


@dataclass(frozen=True)
class Rule:
    """Texts whose ``measure`` lies outside ``low`` to ``high`` break the rule."""

    name: str
    measure: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols / n_words", 0.0, 0.1),
    Rule("stop_words", "n_stop_words / n_words", 0.04, 1.0),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.0, 0.4),
)


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are sorted by hash next to their position; equal neighbours are
    repeats, and the positions they cover are counted once each.
    """
    window = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, words[i + 1], words[i + 2]).alias("h"), i.alias("i")),
    )

    def covered(s: Column) -> Column:
        twice = F.filter(s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return let(F.sort_array(window), covered)


def _measures(text: Column, stop_words: tuple[str, ...]) -> Column:
    """A struct of the counts that rules refer to, all ``long``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))

    def counted(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.translate(text, SPACES, "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeat_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*stop_words))),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in counts.items()])

    return let(F.struct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines")), counted)


def _passes(counts: Column, rules: tuple[Rule, ...]) -> Column:
    """True where every rule's measure exists and lies in its range."""
    verdict = F.lit(True)
    for rule in rules:
        top, bottom = (counts[x.strip()].cast("double") for x in rule.measure.split("/"))
        verdict = verdict & F.coalesce(F.try_divide(top, bottom).between(rule.low, rule.high), F.lit(False))
    return verdict


COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


def judgement(
    text: Column, rules: tuple[Rule, ...] = RULES, least_words: int = 50, most_repeated: float = 0.5, stop_words: tuple[str, ...] = STOP_WORDS
) -> Column:
    """A struct of a text's counts, ``base_failed`` and ``kept``.

    The counts: ``n_words``; ``word_chars`` (code points in words);
    ``n_symbols`` (any of ``#*$%&|<>``); ``n_lines`` and ``n_dup_lines`` (lines
    with a word, and those equal to an earlier one); ``n_repeat_words`` (words
    in three-word windows that occur twice or more); ``n_stop_words``.

    ``base_failed`` marks texts of fewer than ``least_words`` words and texts
    of which more than the share ``most_repeated`` is repeated windows.
    ``kept`` is true for all others that pass every rule. A null or empty text
    has 0 of each count and fails.

    It is one expression, in which nothing is evaluated twice. That also holds
    where Spark moves a filter on ``kept`` down to the scan.
    """

    def judged(counts: Column) -> Column:
        failed = (counts["n_words"] < least_words) | (counts["n_repeat_words"] > most_repeated * counts["n_words"])
        return F.struct(*[counts[c].alias(c) for c in COUNTS], failed.alias("base_failed"), (~failed & _passes(counts, rules)).alias("kept"))

    return let(_measures(text, stop_words), judged)


def judge(docs: DataFrame) -> DataFrame:
    """Add the fields of ``judgement`` to every document.

    Repeated rows are judged alike, an empty table gives an empty one, and
    columns named like a field are replaced.
    """
    names = (*COUNTS, "base_failed", "kept")
    return docs.withColumn("_judgement", judgement(F.col("text"))).withColumns({n: F.col("_judgement")[n] for n in names}).drop("_judgement")
