"""Quality rules over documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per
failed rule, so a new policy (a set of rules that must hold) is a bitwise test on the stored
ledger, and the effect of leaving out a rule is a count over distinct bit patterns; neither reads
a text again. All expressions are Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.sources import scan_table

BLANKS = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails`` is true; ``bit`` is the rule's fixed place in the ledger."""

    name: str
    bit: int
    fails: Callable[[], Column]


# Bits are never reused: a ledger written earlier keeps its meaning when rules are added.
RULES = [
    Rule("too_few_words", 0, lambda: F.col("n_words") < 10),
    Rule("repeated_phrases", 1, lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    Rule("many_symbols", 2, lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule("repeated_lines", 3, lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
    Rule("short_words", 4, lambda: F.col("word_chars") < 2 * F.col("n_words")),
    Rule("long_words", 5, lambda: F.col("word_chars") > 25 * F.col("n_words")),
]

# Each version names the rules that reject a document. Repeated lines are only recorded: line
# deduplication repairs such documents, so no policy throws them away.
POLICIES = {
    "length-and-repetition": ["too_few_words", "repeated_phrases"],
    "prose": ["too_few_words", "repeated_phrases", "many_symbols", "short_words", "long_words"],
}


def policy_mask(policy: str, rules: list[Rule] = RULES) -> int:
    """The bits that reject a document under a policy."""
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in POLICIES[policy])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur at least twice; ``windows`` holds a hash per start word."""

    def twice(pairs: Column) -> Column:
        return F.filter(
            pairs,
            lambda pair, i: F.coalesce(pair["h"] == F.get(pairs, i - 1)["h"], F.lit(False))
            | F.coalesce(pair["h"] == F.get(pairs, i + 1)["h"], F.lit(False)),
        )

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    starts = F.sort_array(F.transform(_let(pairs, twice), lambda pair: pair["at"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda seen, at: F.struct(
            (seen["n"] + WINDOW - F.greatest(seen["upto"] - at, F.lit(0))).alias("n"),
            (at + WINDOW).alias("upto"),
        ),
        lambda seen: seen["n"],
    )


def measure(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) followed by the measurements of each text.

    A NULL or empty text has no words and measures 0 throughout. Input columns named like a
    measurement are replaced by it. Words are runs of non-blank characters; a repeated line is one
    with a word that equals an earlier line of the text; repeated words lie in windows of five words
    that occur at least twice in the text.
    """
    made = {*MEASURES, "_text", "_words", "_lines", "_windows"}
    kept = [F.col(f"`{c}`") for c in keep or documents.columns if c not in made]
    words = F.array_remove(F.split("_text", BLANKS), "")
    at = [lambda i, k=k: F.get("_words", i + k) for k in range(WINDOW)]
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW))
    windows = F.transform(starts, lambda i: F.xxhash64(*[word(i) for word in at]))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return (
        documents.select(*kept, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
        .withColumns({"_words": words, "_lines": lines})
        .withColumn("_windows", windows)
        .select(
            *kept,
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            (F.size(F.split("_text", SYMBOLS)) - 1).cast("long").alias("n_symbols"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.when(repeated, _repeated_words(F.col("_windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        )
    )


def rule_ledger(
    documents: DataFrame, text: str = "text", keep: list[str] | None = None, rules: list[Rule] = RULES
) -> DataFrame:
    """The measurements of every document and ``failures``, with one bit per failed rule."""
    bits = [F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(0).cast("long") for rule in rules]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(documents, text, keep).withColumn("failures", failures)


def passes(policy: str, rules: list[Rule] = RULES) -> Column:
    """True for ledger rows that no rule of the policy rejects."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablation(ledger: DataFrame, policy: str, rules: list[Rule] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    Rows are first counted per bit pattern, so what is left to sum does not grow with the corpus.
    """
    patterns = (
        ledger.select(F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules))).alias("bits"))
        .groupBy("bits")
        .agg(F.count("*").alias("n"))
    )
    names = F.explode(
        F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).alias("bit"))
                  for r in rules if r.name in POLICIES[policy]])
    ).alias("r")
    count = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0))
    return (
        patterns.select("bits", "n", names)
        .groupBy("r.rule")
        .agg(
            count(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
            count(F.col("bits") == F.col("r.bit")).alias("n_only_this_rule"),
        )
    )


def keep_good_documents(documents: DataFrame, policy: str = "prose") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    columns = documents.columns
    shut = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"),
                            F.col("text").alias("text"))
    # A filter would be pushed below the measurements and take each of them apart for every word.
    return rule_ledger(shut).select(F.inline(F.when(passes(policy), F.array("document"))))


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    ledger = rule_ledger(scan_table(spark, tables_dir, "documents"), keep=["doc_id"])
    base = F.col("failures").bitwiseAND(F.lit(policy_mask("length-and-repetition"))) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), passes("prose").alias("kept"), "failures",
    )
