"""Weakly supervised quality filtering using only built-in Spark functions.

Each rule labels a document as good or bad, or abstains. Expectation-maximisation (EM) uses the
agreement between rules to estimate, without labels, each rule's accuracy on good documents and on
each defect class (Dawid and Skene, 1979). Each defect needs its own class, because a single bad
class would converge on the most common defect and miss the others. Documents are scored by their
posterior probability of being good, so a single unreliable rule cannot reject one.

Edge cases: null text has no words, and a rule abstains if its signal is undefined. Rows are scored
and counted independently, including duplicates and regardless of id. Empty input produces an empty
result. Only the id and text columns are read.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelspark.llm.words import WORD_PATTERN, text_or_empty, tokenize_column
from panelspark.operators.scaling import evaluate_once
from panelspark.sources.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 5
# Only vote pattern counts are collected to the driver: at most 3 ** MAX_RULES rows.
MAX_RULES = 12
# Prior accuracy used to initialise and smooth every estimate, and its pseudo-count in documents.
_BELIEF, _BELIEF_WEIGHT = 0.8, 5.0


class Rule(NamedTuple):
    """A labelling rule: the ``defect`` it detects and its SQL predicates over the signals.

    ``bad`` is evaluated first; if neither predicate holds, the rule abstains.
    """

    defect: str
    bad: str
    good: str


RULES = {
    "length": Rule("form", "n_words < 10", "n_words >= 50"),
    "word_length": Rule(
        "form",
        "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        "try_divide(word_chars, n_words) BETWEEN 4 AND 9",
    ),
    "capitals": Rule(
        "form", "n_capitals > 0.5 * n_letters", "n_capitals < 0.15 * n_letters"
    ),
    "line_ends": Rule(
        "form", "n_ended_lines < 0.25 * n_lines", "n_ended_lines > 0.75 * n_lines"
    ),
    "symbols": Rule(
        "noise", "n_symbols > 0.25 * n_words", "n_symbols < 0.05 * n_words"
    ),
    "letters": Rule(
        "noise", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    "lettered_words": Rule(
        "noise", "n_lettered_words < 0.7 * n_words", "n_lettered_words > 0.9 * n_words"
    ),
    "plain_words": Rule(
        "noise", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    "repeated_lines": Rule(
        "repetition", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 AND n_lines > 1"
    ),
    "repeated_words": Rule(
        "repetition",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    "vocabulary": Rule(
        "repetition",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.85)",
    ),
}


class Kind(NamedTuple):
    """A latent document class: its prior (``share``) and per-rule BAD vote rates (``alarms``)."""

    share: float
    alarms: Sequence[float]

    def likelihood(self, votes: Sequence[int]) -> float:
        """Return the joint probability of this class and ``votes``, given which rules abstain."""
        observed = ((vote, p) for vote, p in zip(votes, self.alarms) if vote != ABSTAIN)
        return self.share * math.prod(
            p if vote == BAD else 1 - p for vote, p in observed
        )

    def likelihood_column(self, votes: Column) -> Column:
        """Compute :meth:`likelihood` for an array column of votes."""

        def vote_prob(vote: Column, p_bad: Column) -> Column:
            return when(vote == BAD, p_bad).when(vote == GOOD, 1 - p_bad).otherwise(1.0)

        probs = zip_with(votes, lit(list(self.alarms)), vote_prob)
        return aggregate(probs, lit(self.share), lambda acc, x: acc * x)


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    *,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's signals along with ``failed_rules``, ``quality`` and ``accepted``.

    ``quality`` is the posterior probability that the document is good. A document is accepted if
    its quality is at least ``threshold``.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules, not {len(rules)}")
    vote_exprs = [
        when(F.expr(rule.bad), BAD).when(F.expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules.values()
    ]
    signals_df = materialize(text_signals(docs, id_column, text_column))
    votes_df = signals_df.withColumn("votes", array(*vote_exprs))
    votes = col("votes")
    pattern_counts = sorted(
        tuple(row) for row in votes_df.groupBy("votes").count().collect()
    )
    model = fit_label_model(pattern_counts, [rule.defect for rule in rules.values()])
    probs = {
        defect: params.likelihood_column(votes) for defect, params in model.items()
    }

    failed = array(*(when(votes[i] == BAD, name) for i, name in enumerate(rules)))
    scored_df = votes_df.withColumns(
        {
            "failed_rules": array_compact(failed),
            "quality": probs[None] / sum(probs.values()),
        }
    )
    return scored_df.withColumn("accepted", col("quality") >= threshold).drop("votes")


def fit_label_model(
    pattern_counts: Sequence[tuple[Sequence[int], int]],
    defects: Sequence[str],
    max_steps: int = 200,
    tolerance: float = 1e-6,
) -> dict[str | None, Kind]:
    """Fit the label model to vote pattern counts using EM.

    ``defects`` lists the defect each rule detects. Returns class parameters keyed by defect, with
    the good class under ``None``.
    """
    names = [None, *dict.fromkeys(defects)]
    model = {name: _estimate_class_params(name, defects, [], 0) for name in names}
    n_docs = sum(count for _, count in pattern_counts)
    for _ in range(max_steps):
        expected = {name: [] for name in names}
        for votes, count in pattern_counts:
            probs = {name: params.likelihood(votes) for name, params in model.items()}
            for name, prob in probs.items():
                expected[name].append((votes, count * prob / sum(probs.values())))
        previous = model
        model = {
            name: _estimate_class_params(name, defects, expected[name], n_docs)
            for name in names
        }
        if all(
            math.dist(model[name].alarms, previous[name].alarms) < tolerance
            for name in names
        ):
            break
    return model


def _estimate_class_params(
    name: str | None,
    defects: Sequence[str],
    counts: Sequence[tuple[Sequence[int], float]],
    n_docs: int,
) -> Kind:
    """Run the M-step for one class, given its expected document count per vote pattern."""

    def smoothed_rate(count: float, total: float, prior: float) -> float:
        return (count + prior * _BELIEF_WEIGHT) / (total + _BELIEF_WEIGHT)

    bad_rates = []
    for i, defect in enumerate(defects):
        bad, good = (
            sum(n for votes, n in counts if votes[i] == vote) for vote in (BAD, GOOD)
        )
        p_bad = smoothed_rate(
            bad, bad + good, _BELIEF if defect == name else 1 - _BELIEF
        )
        # Prevent label switching: constrain each rule to be no worse than random on good documents
        # and on its own defect.
        bad_rates.append(
            max(p_bad, 0.5) if defect == name else p_bad if name else min(p_bad, 0.5)
        )
    prior = (1 - _BELIEF) / len(set(defects)) if name else _BELIEF
    return Kind(smoothed_rate(sum(n for _, n in counts), n_docs, prior), bad_rates)


def text_signals(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Compute the text statistics used by the rules, one row per document.

    Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts
    duplicates of earlier lines; ``n_repeat_words`` counts words covered by a 5-gram that occurs
    more than once in the text. A *plain* word consists of letters, with at most one punctuation
    mark on either side.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    df = docs.select(
        col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    df = evaluate_once(
        df,
        words=tokenize_column(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    # Surround each word with single spaces so that patterns are only tried at word starts.
    df = evaluate_once(df, spaced=concat_ws(" ", lit(""), words, lit("")))

    def length_without(pattern: str) -> Column:
        return length(regexp_replace("spaced", pattern, ""))

    def count_words_except(pattern: str) -> Column:
        return size(words) - regexp_count("spaced", lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length("spaced") - size(words) - 1,
        "n_symbols": length_without(r"[^#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_letters": length("spaced") - length_without(r"\p{L}+"),
        "n_capitals": length_without(r"\P{Lu}+"),
        "n_lettered_words": count_words_except(r" [^ \p{L}]++(?= )"),
        "n_plain_words": count_words_except(
            r" (?!\z|\p{P}?+[\p{L}\p{M}'’-]++\p{P}?+ )"
        ),
        "n_lines": size(lines),
        "n_ended_lines": size(F.filter(lines, _has_terminal_punctuation)),
    }
    return df.select(
        "doc_id", *(expr.cast("long").alias(name) for name, expr in counts.items())
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\v\f\r")), lit(1)).isin(*".!?…。\"'”)")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes and short-circuit to zero. For the rest, the n-grams
    are built as strings and sorted to make duplicates adjacent, in O(n log n) time.
    """

    def let(value: Column, func) -> Column:
        """Apply ``func`` to ``value``, evaluating it once however often a lambda references it."""
        return transform(array(value), func)[0]

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(get(ngrams, i - 1).text, get(ngrams, i + 1).text)

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        deltas = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), width)
        )
        return aggregate(deltas, lit(0), lambda acc, x: acc + x)

    def hash_ngram(head: Column, i: Column) -> Column:
        return xxhash64(
            head, *(words[i + offset] for offset in range(1, REPEAT_WINDOW))
        )

    def to_ngram(_: Column, i: Column) -> Column:
        text = concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW))
        return struct(text.alias("text"), i.alias("start"))

    n_ngrams = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    heads = F.slice(words, 1, n_ngrams)
    all_distinct = size(array_distinct(transform(heads, hash_ngram))) == n_ngrams
    count = let(
        let(sort_array(transform(heads, to_ngram)), find_repeat_starts), count_covered
    )
    return when(all_distinct, 0).otherwise(count)
