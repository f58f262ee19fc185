"""Quality rules as a short-circuit cascade, using only built-in Spark SQL functions.

A document is kept if no rule rejects it, so rule order affects only the cost. Each rule is
profiled on a sample, and the rule with the most rejections per second runs first. A single
``CASE`` expression then stops at the first rule that rejects a document. Filtering needs no shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.llm.corpus import id_and_text
from starprep.runtime import log, materialize, scratch_scope

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]+"
_WINDOW_WORDS = 3

# Timings below this are noise; clamp them so that no rule appears to have zero cost.
_MIN_SECONDS = 1e-3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


@dataclass(frozen=True)
class TextMetrics:
    """A text and its words, exposing metrics to rules by name: ``text["n_words"]``.

    A metric is computed at each use unless it is precomputed in ``known``.
    """

    content: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, metric: str) -> Column:
        if metric in self.known:
            return self.known[metric]
        return getattr(self, f"_{metric}")().cast("bigint")

    def characters(self, pattern: str) -> Column:
        """Count the characters in all matches of ``pattern``."""
        matches = F.regexp_extract_all(self.content, F.lit(pattern), 0)
        return F.length(F.concat_ws("", matches)).cast("bigint")

    def _lines(self) -> Column:
        return F.filter(F.split(self.content, "\n"), lambda line: line.rlike(_WORD))

    def _n_words(self) -> Column:
        return F.size(self.words)

    def _word_chars(self) -> Column:
        return F.length(F.concat_ws("", self.words))

    def _n_symbols(self) -> Column:
        return self.characters(_SYMBOLS)

    def _n_lines(self) -> Column:
        return F.size(self._lines())

    def _n_dup_lines(self) -> Column:
        return _let(
            self._lines(), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        )

    def _n_repeat_words(self) -> Column:
        """Count the words covered by repeated n-grams, comparing n-grams by 64-bit hash."""
        num_ngrams = F.size(self.words) - (_WINDOW_WORDS - 1)
        hashes = F.transform(
            F.sequence(F.lit(0), num_ngrams - 1),
            lambda start: F.xxhash64(
                *[self.words[start + offset] for offset in range(_WINDOW_WORDS)]
            ),
        )

        def count_repeated_words(ngram_hashes: Column) -> Column:
            positions = F.sequence(F.lit(0), num_ngrams - 1)
            sorted_ngrams = F.sort_array(
                F.arrays_zip(ngram_hashes.alias("hash"), positions.alias("at"))
            )
            has_duplicates = F.size(F.array_distinct(ngram_hashes)) < num_ngrams
            return F.when(
                has_duplicates, _let(sorted_ngrams, _count_repeated_ngram_words)
            ).otherwise(0)

        return F.when(num_ngrams > 1, _let(hashes, count_repeated_words)).otherwise(0)


def _count_repeated_ngram_words(ordered: Column) -> Column:
    """Count the words covered by duplicate n-grams, given an array of n-grams sorted by hash."""
    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(ordered) - 1),
        lambda i: ordered[i]["hash"] == ordered[i - 1]["hash"],
    )

    def get_word_positions(i: Column) -> Column:
        offsets = range(_WINDOW_WORDS)
        return F.array(
            *[ordered[i - lag]["at"] + offset for lag in (0, 1) for offset in offsets]
        )

    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a text when true."""

    name: str
    rejects: Callable[[TextMetrics], Column]


def _has_abnormal_word_length(text: TextMetrics) -> Column:
    mean_length = F.try_divide(text["word_chars"], text["n_words"])
    return _let(mean_length, lambda length: ~length.between(3, 12))


BASE_RULES = (
    Rule("too_short", lambda text: text["n_words"] < 50),
    Rule(
        "repeated_phrases",
        lambda text: 100 * text["n_repeat_words"] > 50 * text["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda text: 100 * text["n_symbols"] > 10 * text["n_words"]),
    Rule(
        "repeated_lines", lambda text: 100 * text["n_dup_lines"] > 50 * text["n_lines"]
    ),
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule(
        "capitals",
        lambda text: 2 * text.characters(r"\p{Lu}+") > F.length(text.content),
    ),
    Rule("digits", lambda text: 2 * text.characters("[0-9]+") > F.length(text.content)),
    Rule("exclamations", lambda text: 2 * text.characters("!+") > text["n_words"]),
)


@dataclass(frozen=True)
class RuleCascade:
    """Quality rules in evaluation order.

    Words are split on ASCII whitespace, and null text is treated as empty. Each row is evaluated
    on its full text only, regardless of its id, extra columns or duplicate rows. A metric exactly
    at a rule's threshold passes. Empty input returns no rows.
    """

    rules: Sequence[Rule]

    @classmethod
    def tuned(
        cls, docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1_000
    ) -> RuleCascade:
        """Order ``rules`` by rejections per unit cost, profiled on about ``sample_rows`` documents."""
        fraction = min(sample_rows / max(docs.count(), 1), 1.0)
        with scratch_scope(docs.sparkSession):
            sample = materialize(
                docs.select("text").sample(fraction, seed=0).hint("rebalance")
            )
            predicates = [cls([rule]).rejected_by().isNotNull() for rule in rules]
            outcome_counts = sample.groupBy(F.array(*predicates)).count().collect()
            baseline = _time_predicate(
                sample, _apply_to_text(lambda text: text.words.isNull())
            )
            costs = [
                max(_time_predicate(sample, predicate) - baseline, _MIN_SECONDS)
                for predicate in predicates
            ]
        ordered_rules = [
            rules[i] for i in order_by_rejection_per_cost(outcome_counts, costs)
        ]
        log.info(
            "quality rules in order: %s", ", ".join(rule.name for rule in ordered_rules)
        )
        return cls(ordered_rules)

    def rejected_by(self) -> Column:
        """Return the name of the first rule that rejects a row's ``text``, or null if none does."""
        return _apply_to_text(self._first_rejection)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, preserving all columns."""
        return docs.filter(self.rejected_by().isNull())

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, `MEASURES`, ``base_failed`` (by `BASE_RULES`) and ``kept``."""

        def evaluate_rules(text: TextMetrics, metrics: Column) -> Column:
            text = TextMetrics(
                text.content, text.words, {name: metrics[name] for name in MEASURES}
            )
            return F.struct(
                *[metrics[name].alias(name) for name in MEASURES],
                RuleCascade(BASE_RULES)
                ._first_rejection(text)
                .isNotNull()
                .alias("base_failed"),
                self._first_rejection(text).isNull().alias("kept"),
            )

        def build_report_row(text: TextMetrics) -> Column:
            metrics = F.struct(*[text[name].alias(name) for name in MEASURES])
            return _let(
                metrics, lambda bound_metrics: evaluate_rules(text, bound_metrics)
            )

        return id_and_text(docs).select(
            "doc_id", F.inline(F.array(_apply_to_text(build_report_row)))
        )

    def _first_rejection(self, text: TextMetrics) -> Column:
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.rejects(text), rule.name)
        return case_expr


def order_by_rejection_per_cost(
    outcome_counts: Sequence[tuple[Sequence[bool], int]], costs: Sequence[float]
) -> list[int]:
    """Return rule indices, greedily ordered by rejections per unit cost on the remaining rows.

    ``outcome_counts`` counts sampled rows per combination of results. Ties go to the cheaper rule.
    """
    order = []
    remaining = sorted(range(len(costs)), key=lambda i: costs[i])
    while remaining:
        gains = [
            sum(n for rejects, n in outcome_counts if rejects[i]) / costs[i]
            for i in remaining
        ]
        order.append(remaining.pop(gains.index(max(gains))))
        outcome_counts = [
            (rejects, n) for rejects, n in outcome_counts if not rejects[order[-1]]
        ]
    return order


def _apply_to_text(func: Callable[[TextMetrics], Column]) -> Column:
    content = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(content, F.lit(_WORD), 0)
    return _let(words, lambda bound_words: func(TextMetrics(content, bound_words)))


def _time_predicate(sample: DataFrame, predicate: Column) -> float:
    writer = sample.select(predicate).write.format("noop").mode("overwrite")
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time
