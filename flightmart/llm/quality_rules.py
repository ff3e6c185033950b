"""Quality rules as a short-circuit cascade.

A text is rejected by the first rule it fails, and the remaining rules are skipped. Rule order
affects the cost but not which texts are kept. Each rule's cost and selectivity are therefore
estimated on a sample, and the rules run in descending order of rejections per unit of cost.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.profiles import TextProfile
from flightmart.llm.tasks import text_bytes, with_computed_columns


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextProfile], bool]


@dataclass(frozen=True)
class CascadeStep:
    """A cascade rule with its mean cost and rejection rate on the sampled texts that reach it."""

    rule: Rule
    seconds: float
    rejected_share: float


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

RULES = (
    Rule("too_few_words", lambda t: t.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda t: 100 * t.n_repeat_words > MAX_REPEAT_PERCENT * t.n_words,
    ),
    Rule("repeated_lines", lambda t: t.n_dup_lines > 0.5 * len(t.lines)),
    Rule(
        "one_word_dominates", lambda t: t.n_top_word > max(MIN_WORDS, 0.3 * t.n_words)
    ),
    Rule(
        "odd_word_lengths",
        lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    ),
    Rule("few_lettered_words", lambda t: t.n_lettered_words < 0.6 * t.n_words),
    Rule("many_symbols", lambda t: t.n_symbols > 0.1 * t.n_words),
    Rule("mostly_capitals", lambda t: t.n_capitals > 0.4 * t.word_chars),
    Rule("mostly_digits", lambda t: t.n_digits > 0.5 * t.word_chars),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> list[CascadeStep]:
    """Order `rules` by profiling each on about `sample_rows` full texts from `docs`.

    Rules overlap, so each is chosen greedily using only the texts that passed the previous ones.
    Rules that reject no further texts go last, cheapest first. An empty sample preserves the
    input order.
    """

    def profile_batch(texts: pa.Array) -> list:
        results = [
            [_profile_rule(rule, text) for rule in rules] for text in texts.to_pylist()
        ]
        return [
            [[result[field_idx] for result in row] for row in results]
            for field_idx in (0, 1)
        ]

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    profiled = with_computed_columns(
        sample,
        text_bytes(),
        profile_batch,
        "rejected array<boolean>, seconds array<double>",
    )
    rows = profiled.select("rejected", "seconds").collect()
    shape = len(rows), len(rules)
    rejected = np.array([row.rejected for row in rows], bool).reshape(shape)
    seconds = np.array([row.seconds for row in rows], float).reshape(shape)

    steps, remaining = [], list(range(len(rules)))
    while remaining:
        n_texts = max(1, len(rejected))
        rejection_rate, cost = (
            rejected.sum(axis=0) / n_texts,
            seconds.sum(axis=0) / n_texts,
        )
        best = min(
            remaining, key=lambda i: (-rejection_rate[i] / max(cost[i], 1e-9), cost[i])
        )
        steps.append(
            CascadeStep(rules[best], float(cost[best]), float(rejection_rate[best]))
        )
        remaining.remove(best)
        passed = ~rejected[:, best]
        rejected = rejected[passed]
        seconds = seconds[passed]
    return steps


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Add `kept` and `rejected_by`, the first rule in `steps` that the full `text` fails.

    `report` lists `TextProfile` counts to add to every row, whether or not a rule used them.
    A null text is treated as empty, so it has too few words. All rows are returned and evaluated
    independently; existing columns with the same names as the new ones are overwritten.
    """
    rules = [step.rule for step in steps]

    def evaluate_batch(texts: pa.Array) -> list:
        rejected_by = []
        counts = {name: [] for name in report}
        for profile in map(TextProfile, texts.to_pylist()):
            rejected_by.append(
                next((rule.name for rule in rules if rule.rejects(profile)), None)
            )
            for name, values in counts.items():
                values.append(getattr(profile, name))
        return [*counts.values(), rejected_by]

    fields = ", ".join([*(f"{name} long" for name in report), "rejected_by string"])
    evaluated = with_computed_columns(docs, text_bytes(), evaluate_batch, fields)
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def _profile_rule(rule: Rule, text: bytes) -> tuple[bool, float]:
    """Return whether `rule` rejects `text` and the CPU seconds it takes with no cached metrics."""
    start_time = time.thread_time()
    return bool(rule.rejects(TextProfile(text))), time.thread_time() - start_time
