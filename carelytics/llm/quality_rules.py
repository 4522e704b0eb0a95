"""Judge documents by rules that vote, instead of asking that all pass.

Each rule says good, bad or nothing about a text.  How often a rule votes each
way on good and on bad texts is estimated by expectation-maximisation from the
agreement of the rules alone, without labels.  A document stays if, given its
votes, it is more likely good than bad.

Everything about a text is computed within its row, by Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.storage import documents, shared_folder
from carelytics.session import compute_once

# Rules that object to a text: a count, what it is divided by, and the ratio
# from which the rule votes bad.  Below it the rule doesn't vote.
OBJECTIONS = {
    "symbols": ("n_symbols", "n_words", 0.3),
    "capitals": ("n_capitals", "word_chars", 0.3),
    "exclamations": ("n_exclamations", "n_words", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.2),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.5),
    "digits": ("n_digits", "word_chars", 0.3),
    "long_words": ("word_chars", "n_words", 15.0),
}
# The rule that votes good: all of these ratios stay below their value.
PLAIN_PROSE = {
    ("n_symbols", "n_words"): 0.1,
    ("n_capitals", "word_chars"): 0.15,
    ("n_exclamations", "n_words"): 0.1,
    ("n_repeat_words", "n_words"): 0.2,
    ("word_chars", "n_words"): 12.0,
}
ROUNDS = 50
GAPS = "[ \\\\t-\\\\r]"


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each text that the rules look at.

    ``docs`` has a ``text`` column and any others, which are kept.  A word is
    a run of characters other than space and \\x09-\\x0D.  ``n_repeat_words``
    counts the words inside five-word windows that occur again in the text.
    """
    removed = lambda pattern: F.expr(f"length(text) - length(regexp_replace(text, '{pattern}', ''))")
    lines = "filter(split(text, '\\n'), x -> x rlike '[^ \\\\t-\\\\r]')"
    counted = (docs.withColumn("text", F.coalesce("text", F.lit("")))
               .withColumn("_words", F.expr(f"transform(array_remove(split(text, '{GAPS}+'), ''), x -> xxhash64(x))"))
               .withColumn("_lines", F.expr(lines)))
    windows = """CASE WHEN size(_words) < 5 THEN array() ELSE transform(sequence(0, size(_words) - 5),
        i -> xxhash64(_words[i], _words[i + 1], _words[i + 2], _words[i + 3], _words[i + 4])) END"""
    # most texts repeat no window and take none of the steps after this one
    repeats = """CASE WHEN size(array_distinct(_windows)) < size(_windows)
        THEN array_sort(transform(_windows, (x, i) -> struct(x AS hash, i AS at))) END"""
    places = """CASE WHEN _repeats IS NOT NULL THEN array_sort(transform(filter(
        transform(_repeats, (x, i) -> struct(x.at AS at,
            coalesce(get(_repeats, i - 1).hash = x.hash, false) OR coalesce(get(_repeats, i + 1).hash = x.hash, false) AS again)),
        x -> x.again), x -> x.at)) END"""
    covered = """coalesce(aggregate(transform(_places, (x, i) -> least(5, coalesce(get(_places, i + 1) - x, 5))),
        0L, (total, x) -> total + x), 0L)"""
    return (counted.withColumn("_windows", F.expr(windows)).withColumn("_repeats", F.expr(repeats))
            .withColumn("_places", F.expr(places))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.expr(f"length(regexp_replace(text, '{GAPS}+', ''))").cast("long"),
                "n_symbols": removed("[#*$%&|<>]+").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.expr(covered).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_capitals": removed("\\\\p{Lu}+").cast("long"),
                "n_exclamations": removed("!+").cast("long"),
                "n_digits": removed("[0-9]+").cast("long")})
            .drop("_words", "_lines", "_windows", "_repeats", "_places"))


def votes() -> dict[str, Column]:
    """1 for good, -1 for bad, 0 for no vote, by rule."""
    ratio = lambda count, whole: F.try_divide(F.col(count), F.col(whole))
    plain = F.lit(True)
    for (count, whole), limit in PLAIN_PROSE.items():
        plain &= ratio(count, whole) < limit
    return {name: F.when(ratio(count, whole) >= limit, -1).otherwise(0)
            for name, (count, whole, limit) in OBJECTIONS.items()} | {"plain_prose": F.when(plain, 1).otherwise(0)}


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = ROUNDS) -> list[float]:
    """Expectation-maximisation over counted vote patterns.

    A rule's accuracy is the share of its votes that are right; returns the
    log odds of each.  Before any vote a text is as likely good as bad, so that
    one sound objection counts however rare bad texts are.  Every rule starts
    as right nine times in ten and keeps ten such votes, and none counts as
    worse than chance.
    """
    weights = [math.log(9)] * len(patterns[0][0]) if patterns else [0.0] * (len(OBJECTIONS) + 1)
    for _ in range(rounds):
        good = [1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, p, strict=True)))) for p, _ in patterns]
        for rule in range(len(weights)):
            voted = [(n, g if p[rule] > 0 else 1 - g) for (p, n), g in zip(patterns, good, strict=True) if p[rule]]
            right = (sum(n * r for n, r in voted) + 9) / (sum(n for n, _ in voted) + 10)
            weights[rule] = max(0.0, math.log(right / (1 - right)))
    return weights


def learn(judged: DataFrame, rules: dict[str, Column]) -> Column:
    """Probability that a document is good by the votes of ``rules``, learned from all of them.

    The driver receives one count for each pattern of votes, of which eight
    rules have 256 at most.
    """
    counted = judged.select([v.alias(name) for name, v in rules.items()]).groupBy(*rules).count().orderBy(*rules).collect()
    weights = estimate([(tuple(row)[:-1], row[-1]) for row in counted])
    odds = F.lit(0.0)
    for vote, weight in zip(rules.values(), weights, strict=True):
        odds += weight * vote
    return 1 / (1 + F.exp(-odds))


def judge_documents(docs: DataFrame) -> DataFrame:
    """The measures, the probability of being good and the verdict by document.

    Returns ``doc_id``, the measures, ``base_failed``, ``p_good`` and ``kept``,
    one row for each row of ``docs``, so repeated rows are judged alike.  A
    null text counts as empty; it fails the base rule.  Other columns are
    ignored.
    """
    measured = compute_once(measure(docs.select("doc_id", "text")).drop("text"))
    return (measured.withColumn("base_failed", base_failed()).withColumn("p_good", learn(measured, votes()))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_documents`` would keep, as whole rows.

    Texts are measured once: every row's votes are written to shared storage,
    with the row itself unless it fails the base rule.
    """
    spark, rules = docs.sparkSession, votes()
    measured = measure(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    voted = measured.select(F.when(~base_failed(), F.col("doc")).alias("doc"), *[v.cast("byte").alias(name) for name, v in rules.items()])
    path = shared_folder(spark, "quality-votes")
    voted.write.parquet(path)
    voted = spark.read.parquet(path)
    good = learn(voted, {name: F.col(name) for name in rules}) >= 0.5
    return voted.where(F.col("doc").isNotNull() & good).select("doc.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document, with the counts behind it."""
    judged = judge_documents(documents(spark, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "p_good")
