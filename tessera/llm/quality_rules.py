"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds the measurements
and one integer whose bits say which rules failed. A policy is a named mask
over those bits, so a new policy, or the effect of leaving a rule out, needs no
second look at the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space and the characters 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rule name to the condition under which a document fails it, in the order of their bits. New rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
#: Policy version to the rules that it applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def _window_hashes(hashes: Column) -> Column:
    """A 64-bit hash of each window of words, by its start."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda _, i: F.xxhash64(*(F.get(hashes, i + ahead) for ahead in range(WINDOW))))


def _side_by_side(windows: Column) -> Column:
    """Hash and start of each window, equal windows next to each other; nothing if no window repeats."""
    placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed).otherwise(F.array().cast("array<struct<hash:bigint,start:int>>"))


def ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed``, the bits of the rules that a document fails.

    A NULL text has no words and fails ``few_words``. Rows are independent, so
    repeated rows are judged alike and nothing is shuffled. Columns that have a
    measurement's name are replaced.
    """
    given = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(given, r"[ \t-\r]+"), lambda word: word != "")
    lines = F.filter(F.split(given, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    measured = documents.withColumns({"_words": words, "_lines": lines})
    measured = measured.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
    measured = measured.withColumn("_hashes", _window_hashes(F.col("_hashes")))
    measured = measured.withColumn("_windows", _side_by_side(F.col("_hashes")))
    windows = F.col("_windows")
    repeated = F.filter(windows, lambda window, i: (
        (F.get(windows, i - 1)["hash"] == window["hash"]) | (F.get(windows, i + 1)["hash"] == window["hash"])).eqNullSafe(True))
    measured = measured.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda window: window["start"])))
    starts = F.col("_repeated")
    covered = F.transform(starts, lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW))))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_lines": F.size("_lines"),
        "n_symbols": F.length(given) - F.length(F.translate(given, SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.aggregate(covered, F.lit(0), lambda total, added: total + added),
    }
    # A generator's columns are computed once: a later filter on them isn't rewritten into the expressions above.
    counted = measured.select(*(F.col(f"`{name}`") for name in documents.columns if name not in counts and name != "failed"),
                              F.inline(F.array(F.struct(*(count.cast("long").alias(name) for name, count in counts.items())))))
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0) for bit, condition in enumerate(RULES.values())]
    return counted.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def only_obstacle(policy: str, failed: str = "failed") -> Column:
    """The rule without which a policy would keep a ledger row; NULL if it is kept, or fails several rules."""
    bits = F.col(failed).bitwiseAND(F.lit(mask(policy)))
    return F.coalesce(*(F.when(bits == 1 << bit, F.lit(rule)) for bit, rule in enumerate(RULES) if rule in POLICIES[policy]))


def ablations(judged: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would be kept without it.

    The ledger shrinks to one row per combination of bits before anything is
    compared. An empty ledger gives no rows.
    """
    applied = judged.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(F.count("*").alias("documents"))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                                for bit, rule in enumerate(RULES) if rule in POLICIES[policy])))
    each = applied.select("bits", "documents", rules.alias("r")).select("bits", "documents", "r.*")
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("documents")).otherwise(0)).alias("kept_without"))
