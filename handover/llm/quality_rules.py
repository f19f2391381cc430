"""Quality rules learned as a decision list.

Native statistics describe every text. From labelled documents, sequential covering
learns rules one at a time: a rule grows by the threshold condition that separates poor
from good documents best, is pruned on documents held back from growing, and takes the
documents it covers out of the running. The result is a short, readable list of
conjunctions that becomes one conditional expression.

Learning needs only quantiles and histograms: for each condition one aggregation finds
where the rows still covered may be cut, and one counts good and poor labels per feature and
bin, a table whose size does not depend on the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAKS = "[ \\t-\\r]+"
WINDOW = 8
BINS = 32


def text_statistics(docs: DataFrame, text: str = "text", with_document: bool = False) -> DataFrame:
    """doc_id and the counts of every whole text; null counts as empty. `with_document`
    keeps each row's own columns beside them, as one struct.

    n_words, word_chars (characters in words), n_symbols (of #*$%&|<>), n_dup_lines (lines
    with a word that equal an earlier one), n_repeat_words (words inside an eight-word
    window that occurs more than once), n_loud (A-Z and exclamation marks)."""
    given = F.coalesce(F.col(text), F.lit(""))
    whole = [F.struct(*docs.columns).alias("document")] if with_document else []
    kept = ["doc_id", *(["document"] if with_document else [])]
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *whole, given.alias("text")).select(
        *kept,
        F.array_remove(F.split("text", WORD_BREAKS), "").alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z!]+", ""))).alias("n_loud"),
    )
    counted = split.select(
        *kept,
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        "n_loud",
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(1)))
    windows = counted.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    return windows.drop("hashes").withColumn("n_repeat_words", _covered_by_repeats()).select(
        *kept,
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_loud")],
    )


def _covered_by_repeats() -> Column:
    """Words covered by windows whose hash occurs twice or more. Equal hashes are
    neighbours once sorted; the starts found that way, in order, each cover up to eight
    words or as far as the next start."""
    return F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0)).otherwise(
        F.expr(f"""
        aggregate(
          transform(array(array_sort(transform(windows, (h, i) -> struct(h, i)))), s ->
            array_sort(transform(
              filter(transform(s, (x, k) -> struct(x.i as i, x.h = get(s, k - 1).h or x.h = get(s, k + 1).h as again)), x -> x.again),
              x -> x.i))),
          0,
          (total, p) -> total + aggregate(transform(p, (i, k) -> least({WINDOW}, coalesce(get(p, k + 1) - i, {WINDOW}))), 0, (a, b) -> a + b))
        """)
    )


def base_failed() -> Column:
    """Texts too short or too repetitive to judge further."""
    return (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)


def features() -> dict[str, Column]:
    """What conditions compare: the number of words and the other counts per word."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    rates = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_loud")
    return {"n_words": F.col("n_words").cast("double")} | {f"{c} / n_words": F.col(c) / words for c in rates}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def matches(rule: Sequence[Condition]) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column()
    return met


def verdict(rules: Sequence[Rule]) -> Column:
    """The decision list as one expression: false from the first rule that matches."""
    chosen = None
    for rule in rules:
        chosen = F.when(matches(rule), F.lit(False)) if chosen is None else chosen.when(matches(rule), F.lit(False))
    return F.lit(True) if chosen is None else chosen.otherwise(F.lit(True))


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Where conditions may cut these rows: quantiles of all of them, quantiles of the poor
    ones, and just outside the range of the good ones."""
    at = [i / BINS for i in range(1, BINS)]
    wanted = []
    for i, c in enumerate(features().values()):
        poor, good = F.when(F.col("poor"), c), F.when(~F.col("poor"), c)
        cuts = {"a": F.percentile_approx(c, at), "p": F.percentile_approx(poor, at), "l": F.min(good), "h": F.max(good)}
        wanted += [cut.alias(f"{kind}{i}") for kind, cut in cuts.items()]
    found = rows.agg(*wanted).first()
    thresholds = {}
    for i, name in enumerate(features()):
        cuts = {*(found[f"a{i}"] or []), *(found[f"p{i}"] or [])}
        if found[f"h{i}"] is not None:
            cuts |= {found[f"h{i}"], math.nextafter(found[f"l{i}"], -math.inf)}
        thresholds[name] = sorted(cuts)
    return thresholds


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the thresholds the value exceeds."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: value > cut)).alias("bin")


def _best_condition(rows: DataFrame) -> Condition | None:
    """The condition with the highest information gain for poor documents (label 0)."""
    thresholds = _thresholds(rows)
    bins = [F.struct(F.lit(name).alias("name"), _bin(features()[name], cuts)) for name, cuts in thresholds.items() if cuts]
    if not bins:
        return None
    counts = rows.select(F.explode(F.array(*bins)).alias("b"), "poor").groupBy("b.name", "b.bin").agg(
        F.sum(F.col("poor").cast("int")).alias("poor"), F.count(F.lit(1)).alias("all")
    )
    table: dict[str, dict[int, tuple[int, int]]] = {}
    for r in counts.collect():
        table.setdefault(r.name, {})[r.bin] = (r.poor, r["all"])
    best, best_gain = None, 1e-9
    for name in sorted(table):
        poor, total = (sum(v[i] for v in table[name].values()) for i in (0, 1))
        if not 0 < poor < total:
            return None
        low_poor = low_all = 0
        for i, threshold in enumerate(thresholds[name]):
            p, n = table[name].get(i, (0, 0))
            low_poor, low_all = low_poor + p, low_all + n
            for above, p, n in ((False, low_poor, low_all), (True, poor - low_poor, total - low_all)):
                if p:
                    gain = p * (math.log2(p / n) - math.log2(poor / total))
                    if gain > best_gain:
                        best, best_gain = Condition(name, above, threshold), gain
    return best


def _pruned(rule: Rule, held_back: DataFrame) -> tuple[Rule, int, int]:
    """The start of the rule that is most precise on documents not used to grow it,
    with the poor and all documents it covers there. Ties take the shorter rule."""
    sums = []
    for n in range(1, len(rule) + 1):
        hit = matches(rule[:n])
        sums += [F.sum(F.when(hit & F.col("poor"), 1).otherwise(0)), F.sum(F.when(hit, 1).otherwise(0))]
    found = [v or 0 for v in held_back.agg(*[s.alias(str(i)) for i, s in enumerate(sums)]).first()]
    scored = [((found[2 * i] + 1) / (found[2 * i + 1] + 2), -i) for i in range(len(rule))]
    best = -max(scored)[1]
    return rule[: best + 1], found[2 * best], found[2 * best + 1]


def learn_rules(
    labelled: DataFrame, precision: float = 0.95, most_conditions: int = 4, patience: int = 4
) -> list[Rule]:
    """Rules that reject poor documents, in order.

    `labelled` has the text statistics, doc_id and `quality` (0 poor, 1 good; others and
    null are ignored). A third of it, by a hash of doc_id, is held back for pruning. A rule
    is kept if at least `precision` of what it covers there is poor. The rows of one that is
    not are set aside, so that the next rules grow elsewhere; `patience` such rules in a row
    end the list. Without labels of both kinds there are no rules."""
    rest = labelled.where("quality in (0, 1)").withColumn("poor", F.col("quality") == 0)
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    growing, held_back = rest.where(~held), rest.where(held)
    rules: list[Rule] = []
    failed = 0
    while failed < patience:
        rule: Rule = ()
        while len(rule) < most_conditions:
            found = _best_condition(growing.where(matches(rule)))
            if found is None:
                break
            rule = (*rule, found)
        if not rule:
            break
        rule, poor, covered = _pruned(rule, held_back)
        growing = growing.where(~matches(rule))
        if covered and poor >= precision * covered:
            rules.append(rule)
            held_back = held_back.where(~matches(rule))
            failed = 0
        else:
            failed += 1
    return rules
