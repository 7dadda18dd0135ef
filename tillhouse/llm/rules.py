"""Heuristic quality rules, applied as a cascade that short-circuits on the first violation.

Rule order is planned on a sample: each rule is timed, and the planner greedily picks the rule that
rejects the most remaining rows per second. The order affects the cost and which violation is
reported, but never whether a row is kept. All rules are column expressions, and applying the
cascade requires no shuffle.

Edge cases: null text has no words and is rejected as too short. Rows are evaluated independently,
regardless of their ids. Input columns with the same name as an output column are overwritten.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let, unique_column_name
from tillhouse.llm.words import WORD_PATTERN, words
from tillhouse.storage.scratch import materialize, workspace

SAMPLE_ROWS = 2_000

# Minimum rule cost as a fraction of the sample scan time. Anything lower is measurement noise.
_MIN_COST = 0.02


def _count_word_chars(text: Column, words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def _make_char_counter(char_class: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicate_lines(text: Column, words: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array entries with a duplicate key. Entries must sort by key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i + 1)))
            | (key(entry) == key(F.get(sorted_entries, i - 1))),
        )

    return let(F.sort_array(entries), filter_adjacent_duplicates)


def _count_repeated_trigram_words(text: Column, words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash and position are packed into a long and sorted to find a small candidate
    set. Only the candidates are compared as strings, which rules out hash collisions.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.hash(*trigram_at(start)).cast("long"), 32).bitwiseOR(start)

    def resolve_trigram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(start)).alias("text"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    candidates = _find_duplicate_entries(
        F.transform(starts, pack_trigram), lambda entry: F.shiftright(entry, 32)
    )
    duplicates = _find_duplicate_entries(
        F.transform(candidates, resolve_trigram), lambda entry: entry["text"]
    )
    covered_positions = F.flatten(
        F.transform(duplicates["start"], lambda i: F.array(i, i + 1, i + 2))
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


# Quality signals available to rules, each computed from the text and its words.
SIGNALS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": _count_word_chars,
    "n_symbols": _make_char_counter("#*$%&|<>"),
    "n_capitals": _make_char_counter(r"\p{Lu}"),
    "n_digits": _make_char_counter("0-9"),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_trigram_words,
}

SignalGetter = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """A quality rule. The ``broken`` predicate takes a signal getter; a null result passes."""

    name: str
    broken: Callable[[SignalGetter], Column]


TOO_SHORT = Rule("too_short", lambda signal: signal("n_words") < 50)
REPETITIVE = Rule(
    "repetitive", lambda signal: 100 * signal("n_repeat_words") > 50 * signal("n_words")
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("short_words", lambda signal: signal("word_chars") < 2 * signal("n_words")),
    Rule("long_words", lambda signal: signal("word_chars") > 20 * signal("n_words")),
    Rule("symbols", lambda signal: 4 * signal("n_symbols") > signal("n_words")),
    Rule(
        "shouting", lambda signal: 5 * signal("n_capitals") > 2 * signal("word_chars")
    ),
    Rule("numbers", lambda signal: 2 * signal("n_digits") > signal("word_chars")),
    Rule(
        "duplicate_lines", lambda signal: 2 * signal("n_dup_lines") > signal("n_lines")
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A cascade step: a rule with its runtime and rejection rate measured on the sample."""

    rule: Rule
    seconds: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order rules by rejections per second on a uniform sample of about ``sample_rows`` texts.

    Signals in ``reported`` are computed for every row anyway, so they do not add to a rule's cost.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    with workspace(docs.sparkSession):
        texts = docs.select("text").sample(fraction, seed=0)
        texts = texts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        sample = materialize(
            texts.select(_compute_signals(F.col("text"), reported).alias("facts"))
        )
        predicates = [_violates_rule(rule, F.col("facts"), reported) for rule in rules]
        # Collects at most one row per sampled text.
        violation_counts = sample.groupBy(F.array(*predicates)).count().collect()
        scan_time = _measure_runtime(
            sample, F.length("facts.text") > F.size("facts.words")
        )
        costs = [
            max(_measure_runtime(sample, predicate) - scan_time, _MIN_COST * scan_time)
            for predicate in predicates
        ]
    return order_rules(rules, costs, violation_counts)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    violation_counts: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Order rules greedily, given the row count for each combination of violations.

    Rows rejected by an earlier rule do not count toward later rules.
    """
    steps, pending = [], list(range(len(rules)))
    while pending:
        rejected_counts = {
            i: sum(count for violated, count in violation_counts if violated[i])
            for i in pending
        }
        best = max(pending, key=lambda i: (rejected_counts[i] / costs[i], -costs[i]))
        remaining_rows = sum(count for _, count in violation_counts)
        steps.append(
            CascadeStep(
                rules[best], costs[best], rejected_counts[best] / max(remaining_rows, 1)
            )
        )
        pending.remove(best)
        violation_counts = [
            (violated, count)
            for violated, count in violation_counts
            if not violated[best]
        ]
    return steps


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], reported: Sequence[str] = ()
) -> DataFrame:
    """Add the ``reported`` signals, ``rejected_by`` (the first violated rule) and ``kept``."""

    def evaluate_rules(features: Column) -> Column:
        reason = F.lit(None).cast("string")
        for rule in reversed(rules):
            reason = F.when(
                _violates_rule(rule, features, reported), rule.name
            ).otherwise(reason)
        signals = (features[name].alias(name) for name in reported)
        return F.struct(*signals, reason.alias("rejected_by"))

    temp_column = unique_column_name(docs, "judgement")
    # The generator blocks predicate pushdown, so a later filter cannot evaluate the rules twice.
    evaluation = F.explode(
        F.array(let(_compute_signals(F.col("text"), reported), evaluate_rules))
    )
    output_columns = {
        field: F.col(temp_column)[field] for field in (*reported, "rejected_by")
    }
    output_columns["kept"] = output_columns["rejected_by"].isNull()
    return (
        docs.withColumn(temp_column, evaluation)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Plan a cascade on a sample of the documents and apply it to the full dataset."""
    steps = plan_cascade(docs, rules, reported, sample_rows)
    return apply_cascade(docs, [step.rule for step in steps], reported)


def _compute_signals(text: Column, reported: Sequence[str]) -> Column:
    text = F.coalesce(text, F.lit(""))

    def build_features(words: Column) -> Column:
        signals = (
            SIGNALS[name](text, words).cast("long").alias(name) for name in reported
        )
        return F.struct(text.alias("text"), words.alias("words"), *signals)

    return let(words(text), build_features)


def _violates_rule(rule: Rule, features: Column, reported: Sequence[str]) -> Column:
    def get_signal(name: str) -> Column:
        if name in reported:
            return features[name]
        return SIGNALS[name](features["text"], features["words"]).cast("long")

    return F.coalesce(rule.broken(get_signal), F.lit(False))


def _measure_runtime(sample: DataFrame, predicate: Column) -> float:
    """Return the best of two timings in seconds, since the first run includes code generation."""
    timings = []
    for _ in range(2):
        start_time = perf_counter()
        sample.select("facts", predicate).write.format("noop").mode("overwrite").save()
        timings.append(perf_counter() - start_time)
    return min(timings)
