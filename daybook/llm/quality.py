"""Quality rules applied as a short-circuit cascade, using only built-in Spark functions.

Each rule is first profiled on a sample. The cascade then evaluates the rules in order of rejections
per unit of time and stops at the first failure, so expensive rules only run on documents that pass
the cheap ones. Rule order affects the cost and the rejection reason, never the pass/fail result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import (
    WORD_PATTERN,
    with_pushdown_barrier,
    let,
    null_to_empty,
    index_range,
    restore_input_columns,
    nest_input_columns,
    words,
)


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over a document's signals, ``text`` and ``words``."""

    name: str
    fails: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda doc: doc["n_words"] < 50),
    Rule(
        "repeated_phrases",
        lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"],
    ),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda doc: 100 * doc["n_symbols"] > 25 * doc["n_words"]),
    Rule("short_words", lambda doc: doc["word_chars"] < 3 * doc["n_words"]),
    Rule("long_words", lambda doc: doc["word_chars"] > 12 * doc["n_words"]),
    Rule("repeated_lines", lambda doc: 100 * doc["n_dup_lines"] > 60 * doc["n_lines"]),
    Rule("capitals", lambda doc: 100 * doc["n_capitals"] > 50 * doc["word_chars"]),
    Rule(
        "few_letters", lambda doc: 100 * doc["n_non_letters"] > 50 * doc["word_chars"]
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: run time per rule and document count per combination of failed rules."""

    nanoseconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order rules greedily by the number of remaining documents rejected per unit of cost.

        Ties are broken by lower cost, then by input order.
        """
        ordered: list[Rule] = []

        def get_priority(rule: Rule) -> tuple[float, float]:
            n_rejected = sum(
                count
                for failed, count in self.outcomes.items()
                if rule.name in failed
                and not any(earlier.name in failed for earlier in ordered)
            )
            cost = max(self.nanoseconds[rule.name], 1)
            return n_rejected / cost, -cost

        while remaining := [rule for rule in rules if rule not in ordered]:
            ordered.append(max(remaining, key=get_priority))
        return ordered


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Apply ``rules`` to ``text`` and add ``kept``, ``rejected_by`` and the signals in ``report``.

    ``rejected_by`` is the first failing rule in the cascade and may vary between runs if several
    rules fail. A rule that evaluates to null passes. Reported signals are computed for every
    document, so their rules add no cost and move to the front.

    Rows are evaluated independently, regardless of length or duplication. A null or empty text has
    all signals 0 and fails as too short. Rule order is based on about ``sample_size`` documents.
    """
    cascade = profile_rules(docs, rules, report=report, sample_size=sample_size).order(
        rules
    )
    signals_df, doc_cols = _compute_signals(docs, report)
    null_reason = F.lit(None).cast("string")
    reason = F.coalesce(
        *(F.when(rule.fails(doc_cols), rule.name) for rule in cascade), null_reason
    )
    evaluated_df = signals_df.select(
        "row", *report, with_pushdown_barrier(rejected_by=reason)
    )
    return restore_input_columns(
        evaluated_df, *report, "rejected_by", kept=F.col("rejected_by").isNull()
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> RuleProfile:
    """Run every rule on a sample, recording its failures and its run time on the executors."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample_df, doc_cols = _compute_signals(
        docs.select("text").sample(fraction, seed=0), report
    )
    nano_time = F.expr("CAST(java_method('java.lang.System', 'nanoTime') AS BIGINT)")
    trials = F.array(
        *(
            F.struct(
                nano_time.alias("began"),
                F.when(rule.fails(doc_cols), rule.name).alias("failed"),
                nano_time.alias("ended"),
            )
            for rule in rules
        )
    )
    durations = (
        F.expr(f"sum(trials[{i}].ended - trials[{i}].began)") for i in range(len(rules))
    )
    outcomes = (
        sample_df.select(with_pushdown_barrier(trials=trials))
        .groupBy(F.array_compact("trials.failed").alias("failed"))
        .agg(F.count("*").alias("n_docs"), F.array(*durations).alias("times"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(row.times[i] for row in outcomes)
            for i, rule in enumerate(rules)
        },
        {frozenset(row.failed): row.n_docs for row in outcomes},
    )


def _compute_signals(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Add the reported signals as columns, leaving the rest as lazily evaluated expressions."""
    signals = _build_signal_columns(F.col("text"), F.col("words"))
    signals_df = nest_input_columns(
        docs, with_pushdown_barrier(text=null_to_empty("text"), words=words("text"))
    )
    if report:
        signals_df = signals_df.select(
            "*", with_pushdown_barrier(**{name: signals[name] for name in report})
        )
    return signals_df, signals | {
        name: F.col(name) for name in ("text", "words", *report)
    }


def _build_signal_columns(text: Column, tokens: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.length(F.regexp_replace(text, r"[a-z\s\p{L}\p{M}]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_trigram_words(tokens),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Trigrams are first packed into longs (hash in the high bits, position in the low bits), which
    are cheap to sort. Only those with a duplicate hash are then sorted and compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("start")
        )

    packed_trigrams = F.transform(
        index_range(F.size(tokens) - 2),
        lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(start),
    )
    candidates = _keep_duplicate_keys(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _keep_duplicate_keys(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram.phrase
    )
    covered = F.transform(
        duplicates, lambda trigram: F.sequence(trigram.start, trigram.start + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _keep_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
