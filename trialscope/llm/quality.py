"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores its measurements
and one bit per failed rule, so that a policy is only a mask over those bits:
policies can be versioned, compared and ablated without reading a text again.
Everything here is a narrow projection, except ``ablation``, which counts the
few distinct bit patterns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.columns import WHITE_SPACE, WORD, WORD_GAP, free_name, with_value

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``failed`` tells from a document's measurements whether it breaks the rule."""

    name: str
    failed: Callable[[Column], Column]


#: A rule's place in this list is its bit; new rules go to the end, so that stored ledgers stay readable.
RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("mostly_capitals", lambda m: 10 * m["n_capitals"] > 3 * m["word_chars"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("long_words", lambda m: m["word_chars"] > 25 * m["n_words"]),
)

#: Rules that each version of the policy enforces.
POLICIES = {
    "base": ("too_short", "repeated_windows"),
    "symbols": ("too_short", "repeated_windows", "many_symbols", "mostly_capitals"),
    "full": tuple(rule.name for rule in RULES),
}
DEFAULT_POLICY = "full"


def mask(policy: str) -> int:
    """Bits of the rules that a policy enforces."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def _in_repeated_windows(starts: Column) -> Column:
    """Words covered by three-word windows that start at these ascending places."""
    steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                       lambda here, following: F.least(F.lit(3), F.coalesce(following - here, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measured(docs: DataFrame, text: str = "text", name: str = "ledger") -> tuple[DataFrame, str]:
    """``docs`` with one more column: the document's ledger entry.  Also returns that column's name.

    The entry is a struct of ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_capitals``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words`` and
    ``failures``, all long.  A null text counts as an empty one and fails
    ``too_short``.  Rows are neither dropped nor merged, and columns of
    ``docs`` may have any name.
    """
    kept = list(docs.columns)
    entry, words, hashes, places, starts = (free_name(docs, n) for n in (name, "w", "h", "p", "s"))
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    df = with_value(docs, words, F.regexp_extract_all(body, F.lit(WORD), F.lit(0)))
    w = F.col(words)
    windows = F.when(F.size(w) > 2, F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    df = with_value(df, hashes, windows)
    h = F.col(hashes)
    # Equal windows are neighbours once sorted; documents without any skip the sort.
    df = with_value(df, places, F.when(F.size(F.array_distinct(h)) < F.size(h), F.sort_array(
        F.transform(h, lambda value, i: F.struct(value.alias("h"), i.alias("i"))))))
    p = F.col(places)
    df = with_value(df, starts, F.sort_array(F.transform(F.filter(
        p, lambda x, i: F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
    lines = F.filter(F.split(body, "\n"), lambda line: F.regexp_replace(line, WORD_GAP, "") != "")

    def without(characters: str) -> Column:
        return F.length(body) - F.length(F.translate(body, characters, ""))

    measures = F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(body, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        without(CAPITALS).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(_in_repeated_windows(F.col(starts)), F.lit(0)).cast("long").alias("n_repeat_words"))
    df = with_value(df, entry, measures).select(*[f"`{c}`" for c in kept], entry)
    return df.withColumn(entry, F.col(entry).withField("failures", _failures(F.col(entry)))), entry


def _failures(measures: Column) -> Column:
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(rule.failed(measures), F.lit(1 << bit)).otherwise(0).cast("long"))
    return bits


def passes(entry: str, policy: str = DEFAULT_POLICY) -> Column:
    """Whether a ledger entry breaks none of the policy's rules."""
    return F.col(entry)["failures"].bitwiseAND(F.lit(mask(policy))) == 0


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, measurements, ``failures`` bits, and the verdict of every policy."""
    df, entry = measured(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    return df.select("doc_id", f"{entry}.*", *[passes(entry, p).alias(f"passes_{p}") for p in POLICIES])


def ablation(entries: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that fail it alone.

    Dropping a rule from the policy would bring back exactly ``only_this``.
    Documents are first counted per bit pattern, at most one row for each of
    the 2^rules patterns, so the ledger is read once whatever the policy.
    """
    patterns = (entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("bits"))
                .agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy]])
    rows = patterns.select("bits", "n", F.inline(rules))
    return (rows.groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this"))
            .orderBy("rule"))
