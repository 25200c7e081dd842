"""Quality rules: text statistics and a learned decision list, all in Spark expressions.

The statistics are computed row by row without a shuffle. Rules are learned by sequential
covering from labelled statistics: each rule grows one threshold condition at a time by
information gain on two thirds of the labelled rows, is pruned on the other third, and
must be precise there. Each step is one small aggregation over all labelled rows; only its
counts (features x cut points) reach the driver. The result is an ordered conditional
expression that any later job can apply or print.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackframe.llm.text import words
from stackframe.session import cut_lineage

log = logging.getLogger(__name__)

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
CUT_POINTS = 32
MAX_RULES, MAX_CONDITIONS = 12, 4
#: Share of rejected documents that must really be bad, on rows the rule was not grown on.
LEAST_PRECISION = 0.9

#: What the rules may look at, as shares so that they mean the same for every text length.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "upper_case_share": "n_upper / greatest(word_chars, 1)",
    "punctuation_per_word": "n_punctuation / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "word_count": "cast(n_words as double)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts of every whole text, and the shares in ``FEATURES``; ``keep`` names columns to carry along.

    A null text has no words and all counts are 0. n_repeat_words counts the words inside
    8-word windows that occur twice or more in the text, the first occurrence included.
    """
    last = WINDOW_WORDS - 1
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cut = docs.select(*keep, text.alias("_text"), words(text).alias("_words"), F.filter(
        F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0).alias("_lines"))
    hashed = cut.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("n_upper"), F.regexp_count("_text", F.lit("[.,;:!?]")).alias("n_punctuation"),
        F.regexp_count("_text", F.lit("[0-9]")).alias("n_digits"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    window = ", ".join(f"_hashes[i + {k}]" for k in range(WINDOW_WORDS))
    counts = [c for c in hashed.columns if c != "_hashes"]
    windows = hashed.select(*counts, F.expr(
        f"if(n_words > {last}, transform(sequence(0, size(_hashes) - {WINDOW_WORDS}), i -> xxhash64({window})), array())").alias("_windows"))
    ordered = windows.select(*counts, F.expr(
        "if(size(array_distinct(_windows)) < size(_windows), array_sort(transform(_windows, (h, i) -> struct(h, i))), array())").alias("_sorted"))
    repeated = ordered.select(*counts, F.expr(
        "array_sort(transform(filter(_sorted, (e, k) -> (k > 0 and _sorted[greatest(k - 1, 0)].h = e.h)"
        " or (k < size(_sorted) - 1 and _sorted[least(k + 1, size(_sorted) - 1)].h = e.h)), e -> e.i))").alias("_repeated"))
    counted = repeated.select(*counts, F.expr(
        "aggregate(_repeated, named_struct('upto', 0, 'n', 0L), (acc, i) -> named_struct("
        f"'upto', i + {WINDOW_WORDS}, 'n', acc.n + i + {WINDOW_WORDS} - greatest(acc.upto, i)), acc -> acc.n)").alias("n_repeat_words"))
    return counted.select("*", *(F.expr(rule).alias(name) for name, rule in FEATURES.items()))


def _counts(rows: DataFrame, keys: list[str]) -> list:
    return rows.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    if not bad:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(bad_before / (bad_before + good_before)))


def _cut_points(rows: DataFrame) -> dict[str, list[float]]:
    """Thresholds to try: halfway between neighbouring quantiles of the good and of the bad documents."""
    shares = [k / CUT_POINTS for k in range(CUT_POINTS + 1)]
    found = rows.groupBy("bad").agg(*(F.percentile_approx(c, shares, 10_000).alias(c) for c in FEATURES)).collect()
    cuts = {}
    for name in FEATURES:
        points = sorted({p for row in found for p in row[name] or []})
        cuts[name] = [(a + b) / 2 for a, b in zip(points, points[1:], strict=False)]
    return cuts


def _bin(name: str, points: list[float]) -> Column:
    cuts = F.lit(points) if points else F.array().cast("array<double>")
    return F.size(F.filter(cuts, lambda cut: cut < F.col(name))).alias(name)


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Condition]:
    """Add the condition with the largest gain until no good document is covered or nothing is gained.

    ``rows`` hold bin numbers in place of values, and so do the conditions.
    """
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS:
        covered = rows
        for condition in rule:
            covered = covered.where(condition.column())
        bins = F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).alias("bin")) for name in cuts)))
        found = _counts(covered.select("bad", bins.alias("at")).select("bad", "at.*"), ["feature", "bin"])
        total = [sum(r[k] for r in found if r.feature == next(iter(cuts))) for k in ("bad", "good")]
        if not total[0] or not total[1]:
            break
        options = []
        for name, points in cuts.items():
            own = {r.bin: (r.bad, r.good) for r in found if r.feature == name}
            below = [0, 0]
            for k in range(len(points)):
                below = [below[j] + own.get(k, (0, 0))[j] for j in (0, 1)]
                options.append((_gain(*below, *total), Condition(name, False, k)))
                options.append((_gain(total[0] - below[0], total[1] - below[1], *total), Condition(name, True, k)))
        gain, best = max(options, key=lambda o: (o[0], o[1].feature, o[1].threshold))
        if gain <= 0:
            break
        rule.append(best)
    else:
        log.info("quality rules: a rule has reached %d conditions", MAX_CONDITIONS)
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], int, int]:
    """Keep the first conditions that do best on rows the rule was not grown on."""
    passed, holds = F.lit(0), F.lit(True)
    for condition in rule:
        holds = holds & condition.column()
        passed = passed + holds.cast("int")
    found = {r["passed"]: (r["bad"], r["good"]) for r in _counts(rows.select("bad", passed.alias("passed")), ["passed"])}
    best = ([], 0, 0)
    for k in range(1, len(rule) + 1):
        bad, good = (sum(v[j] for p, v in found.items() if p >= k) for j in (0, 1))
        worth = lambda b, g: (b + 1) / (b + g + 2)
        if best[0] == [] or worth(bad, good) > worth(*best[1:]):
            best = (rule[:k], bad, good)
    return best


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Ordered rules that reject bad documents.

    ``labelled`` has the columns of ``FEATURES``, ``bad`` (1 or 0) and ``doc_id``, which splits the
    rows. Without labelled rows of both kinds there are no rules, so every document passes.
    """
    labelled = labelled.select(
        *FEATURES, F.col("bad").cast("long").alias("bad"), (F.coalesce(F.xxhash64("doc_id"), F.lit(0)) % 3 == 0).alias("held")).where("bad is not null")
    labelled = cut_lineage(labelled)
    cuts = _cut_points(labelled)
    rules: list[list[Condition]] = []
    # Values are compared with the cut points once: a value's bin is the number of cut points below it.
    left = cut_lineage(labelled.select("bad", "held", *(_bin(name, points) for name, points in cuts.items())))
    while len(rules) < MAX_RULES:
        rule = _grow(left.where("not held"), cuts)
        if not rule:
            break
        rule, bad, good = _prune(left.where("held"), rule)
        if bad + good == 0 or bad < LEAST_PRECISION * (bad + good):
            break
        rules.append([Condition(c.feature, c.above, cuts[c.feature][int(c.threshold)]) for c in rule])
        left = left.where(~_all(rule))
    else:
        log.warning("quality rules: stopped at %d rules, more might be found", MAX_RULES)
    return rules


def _all(rule: list[Condition]) -> Column:
    holds = F.lit(True)
    for condition in rule:
        holds = holds & condition.column()
    return holds


def first_matching_rule(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that rejects the document, from 1; 0 if none does."""
    verdict = None
    for k, rule in enumerate(rules, 1):
        verdict = F.when(_all(rule), k) if verdict is None else verdict.when(_all(rule), k)
    return (F.lit(0) if verdict is None else verdict.otherwise(0)).cast("int")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, *keep: str) -> DataFrame:
    """Statistics and verdict of every document.

    Reads doc_id and text of ``docs``, and doc_id and quality (1 good, 0 bad) of ``labels``; other
    columns are ignored. A document fails the base checks with under 20 words or with over 30% of
    its words in repeated windows; of the rest, the learned rules reject some. Repeated rows are
    judged alike; a label with a null id or null quality teaches nothing. ``keep`` names columns of
    ``docs`` to carry along.
    """
    statistics = cut_lineage(text_statistics(docs, "doc_id", *keep))
    known = labels.where("quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = statistics.withColumn("base_failed", base_failed)
    rules = learn_rules(judged.where("not base_failed").join(known, "doc_id"))
    return judged.withColumn("rule", first_matching_rule(rules)).withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule", *keep)
