"""Rule-based quality filtering with a ledger of rule outcomes.

Every rule is evaluated once per document.  The ledger keeps the failures as
bits of one integer beside the measurements, so that another policy (a set of
rules that reject) or an ablation needs the small ledger only, never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.common import SPACES, let, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50


def _failures(m: Column) -> dict[str, Column]:
    """Rule name -> condition on the measures ``m`` under which a document fails it.

    The position is the rule's bit in the ledger: append new rules, never reorder.
    """
    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "too_few_words": m["n_words"] < MIN_WORDS,
        "repeated_phrases": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "short_words": m["word_chars"] / words < 2,
        "long_words": m["word_chars"] / words > 20,
        "symbols": m["n_symbols"] / words > 0.1,
        "repeated_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)) > 0.5,
    }


RULES = ("too_few_words", "repeated_phrases", "short_words", "long_words", "symbols", "repeated_lines")
BASE_RULES = ("too_few_words", "repeated_phrases")

# Policy version -> rules that reject a document.
POLICIES = {
    "v1": BASE_RULES,
    "v2": (*BASE_RULES, "short_words", "long_words", "symbols", "repeated_lines"),
}
CURRENT_POLICY = "v2"


def _repeat_words(w: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hashes.  Sorting (hash, position) brings
    equal windows together; the covered words follow from the sorted positions.
    """
    windows = F.transform(
        F.slice(w, 1, F.size(w) - 2),
        lambda first, i: F.struct(F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
    repeated = let(F.sort_array(windows), lambda s: F.filter(
        F.transform(s, lambda x, j: F.when(
            F.coalesce(x["h"] == F.get(s, j - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, j + 1)["h"], F.lit(False)), x["i"])),
        lambda i: i.isNotNull()))
    covered = let(F.sort_array(repeated), lambda p: F.aggregate(
        F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, n: total + n))
    return F.when(F.size(w) < 3, 0).otherwise(covered)


def measures(text: Column) -> Column:
    """Every measurement the rules use, as one struct (null text: all zero)."""
    content = F.coalesce(text, F.lit(""))
    of_words = let(words(text), lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeated")))
    of_lines = let(F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    return let(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda m: F.struct(
        m["words"]["n"].cast("long").alias("n_words"),
        F.length(F.translate(content, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        m["lines"]["n"].cast("long").alias("n_lines"),
        m["lines"]["repeated"].cast("long").alias("n_dup_lines"),
        m["words"]["repeated"].cast("long").alias("n_repeat_words")))


def failed_rules(m: Column) -> Column:
    """The bits of the rules that a document with measures ``m`` fails."""
    failures = _failures(m)
    return reduce(lambda a, b: a.bitwiseOR(b), [F.when(failures[r], F.lit(1 << i)).otherwise(F.lit(0)) for i, r in enumerate(RULES)])


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, measurements and ``failed``, the bits of the rules it fails.

    Null and empty texts measure zero and fail the word count.  Repeated rows
    give repeated ledger rows; other columns of the input are ignored.
    """
    entry = let(measures(F.col("text")), lambda m: F.struct(m.alias("m"), failed_rules(m).alias("failed")))
    return docs.select("doc_id", entry.alias("entry")).select("doc_id", "entry.m.*", "entry.failed")


def mask(rules: tuple[str, ...]) -> int:
    """The ledger bits of some rules."""
    return sum(1 << RULES.index(r) for r in rules)


def passes(failed: Column, policy: str) -> Column:
    """Whether a document that fails the rules in ``failed`` passes a policy version."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def accepted_documents(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The rows of the documents that a policy accepts, in one pass without a shuffle."""
    return docs.where(let(measures(F.col("text")), lambda m: passes(failed_rules(m), policy)))


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The second count is what dropping the rule from the policy would bring back.
    """
    names, active = POLICIES[policy], F.col("failed").bitwiseAND(mask(POLICIES[policy]))
    counts = rows.agg(*[F.struct(
        F.lit(name).alias("rule"),
        F.count_if(active.bitwiseAND(mask((name,))) != 0).alias("failed"),
        F.count_if(active == mask((name,))).alias("failed_alone")).alias(name) for name in names])
    return counts.select(F.explode(F.array(*names)).alias("r")).select("r.*")
