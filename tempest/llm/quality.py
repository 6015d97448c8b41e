"""Quality rules: text statistics, fixed base limits and a learned decision list."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words; a window found twice in a text counts as repeated

#: Shares that the learned rules compare with thresholds, from the statistics columns.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur twice or more."""
    hashes = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))

    def covered(found: Column) -> Column:
        # Equal windows lie side by side once sorted; this keeps the work near linear.
        same = lambda entry, other: F.coalesce(F.get(found, other)["hash"] == entry["hash"], F.lit(False))
        starts = F.sort_array(F.transform(
            F.filter(found, lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["at"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, start, lambda acc, at: F.struct(
            at.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n")), lambda acc: acc["n"])

    pairs = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return F.coalesce(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), let(pairs(h), covered))), F.lit(0))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word, line and character counts of every text, by doc_id.

    Words are runs without blanks (space, tab to carriage return). A null text
    counts as empty and has zeros throughout. Repeated rows stay.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, f"^{BLANKS}$", "") != "")
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return documents.select(
        "doc_id", of_words.alias("w"), of_lines.alias("l"), count("[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"), count("[!?]").alias("n_marks"), count("[0-9]").alias("n_digits"),
    ).select("doc_id", "w.*", "l.*", "n_symbols", "n_capitals", "n_marks", "n_digits")


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Literal:
    """One comparison of a rule: ``feature`` at or above (or below) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold


def _holds(rule: list[Literal]) -> Column:
    column = F.lit(True)
    for literal in rule:
        column = column & literal.column()
    return column


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """FOIL's information gain of a literal."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(statistics: DataFrame, labels: DataFrame, max_rules: int = 8, max_literals: int = 3,
                bins: int = 64, precision: float = 0.9, min_cover: int = 5) -> list[list[Literal]]:
    """An ordered list of rules, each a conjunction of thresholds that marks bad texts.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null are
    ignored. Sequential covering: a rule grows literal by literal on two thirds
    of the labelled texts and is pruned on the other third; the texts it covers
    then leave the search. Learning ends when a new rule is under ``precision``
    on the held-out third, or no bad text is left. Only counts per feature, bin
    and label come to the driver: their number doesn't depend on the table's size.
    """
    names = list(FEATURES)
    rows = stored(statistics.join(labels.select("doc_id", "quality").dropna(), "doc_id").select(
        *statistics.columns, (F.col("quality") == 0).alias("bad"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow")), "quality-labels")
    points = rows.agg(*[F.percentile_approx(F.expr(e), [i / bins for i in range(1, bins)], 1000) for e in FEATURES.values()]).first()
    cuts = {n: sorted({c for c in p or []}) for n, p in zip(names, points)}
    if not any(cuts.values()):
        return []

    def bin_of(name: str) -> Column:
        """How many cuts of a feature its value reaches."""
        value = F.expr(FEATURES[name])
        return F.size(F.filter(F.array(*[F.lit(c) for c in cuts[name]]), lambda cut: cut <= value))

    rows = stored(rows.select("*", F.array(*[bin_of(n) for n in names]).alias("bins")), "quality-bins")

    def counts(left: DataFrame) -> dict:
        table = {(r[0], r[1], r[2], r[3]): r[4] for r in left.select("grow", "bad", F.posexplode("bins").alias("feature", "bin"))
                 .groupBy("grow", "bad", "feature", "bin").count().collect()}

        def total(grow: bool, bad: bool, literal: Literal | None) -> int:
            if literal is None:
                return sum(n for (g, b, f, _), n in table.items() if (g, b, f) == (grow, bad, 0))
            feature, cut = names.index(literal.feature), cuts[literal.feature].index(literal.threshold)
            return sum(n for (g, b, f, x), n in table.items() if (g, b, f) == (grow, bad, feature) and (x > cut) == literal.above)
        return total

    rules: list[list[Literal]] = []
    left = rows
    while len(rules) < max_rules:
        rule, score = [], []
        inside = left
        for _ in range(max_literals):
            total = counts(inside)
            bad, good = total(True, True, None), total(True, False, None)
            if not bad or rule and not good:
                break
            options = [Literal(n, above, c) for n in names for c in cuts[n] for above in (True, False)]
            gains = [(_gain(total(True, True, o), total(True, False, o), bad, good), -i) for i, o in enumerate(options)]
            gain, at = max(gains)
            if gain <= 0:
                break
            rule.append(options[-at])
            inside = inside.where(rule[-1].column())
            score.append((total(False, True, rule[-1]), total(False, False, rule[-1])))
        if not rule:
            break
        # Prune: keep the shortest prefix that does best on the held-out third.
        value = [(b - g) / (b + g) if b + g else -1.0 for b, g in score]
        keep = value.index(max(value))
        bad, good = score[keep]
        if bad < min_cover or bad < precision * (bad + good):
            break
        rules.append(rule[: keep + 1])
        left = left.where(~_holds(rules[-1]))
    return rules


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every text: doc_id, counts, base_failed, rule and kept.

    ``rule`` is the number of the first learned rule that fits (null: none). A
    text is kept when neither the base limits nor a learned rule reject it.
    Without labels only the base limits apply. An empty table gives no rows.
    """
    statistics = stored(text_statistics(documents), "text-statistics")
    rules = learn_rules(statistics, labels)
    rule = F.lit(None).cast("int")
    for number, literals in reversed(list(enumerate(rules))):
        rule = F.when(_holds(literals), F.lit(number)).otherwise(rule)
    return (statistics.withColumn("base_failed", base_failed()).withColumn("rule", rule)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
