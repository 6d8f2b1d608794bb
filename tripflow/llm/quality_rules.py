"""Text quality rules, applied as a filter cascade that short-circuits on the first failure.

A sample is profiled to find the cost of each metric and the rules each text fails. Rules are then ordered greedily by
rejections per second (Munagala, Babu, Motwani and Widom, 2005). Both rejection rate and cost are conditional on the
preceding rules: rejected texts are not evaluated again, and computed metrics are reused at no cost. The sample affects
only the order. Every text is evaluated in full, and whether it is kept does not depend on the order.
"""

import time
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import to_valid_utf8, with_computed_columns
from tripflow.llm.text_measures import PROBES, Probe

_COMPARISON_SECONDS = 1e-8


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric, or on its ratio to the metric `per`. A ratio of 0 / 0 passes."""

    name: str
    measure: str
    per: str | None = None
    at_least: float = -np.inf
    at_most: float = np.inf

    @property
    def measures(self) -> set[str]:
        return {self.measure, self.per} - {None}

    def fails(self, metrics: Mapping[str, np.ndarray]) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            value = metrics[self.measure] / (metrics[self.per] if self.per else 1)
        return (value < self.at_least) | (value > self.at_most)


# Thresholds for prose in any language with space-delimited words, mostly based on Rae et al. (2021).
PROSE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.3),
    QualityRule("one_word_dominates", "n_top_word", per="n_words", at_most=0.3),
    QualityRule("few_real_words", "n_lettered_words", per="n_words", at_least=0.8),
    QualityRule("shouting", "n_capitals", per="n_letters", at_most=0.5),
    QualityRule("bullet_list", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("teasers", "n_ellipsis_lines", per="n_lines", at_most=0.3),
    QualityRule("placeholder_text", "n_placeholders", at_most=0),
)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: the text count per combination of failed rules, and each probe's cost in seconds per text."""

    outcomes: Mapping[frozenset[QualityRule], int]
    seconds: Mapping[Probe, float]

    def rejection_rate(
        self, rule: QualityRule, preceding_rules: Collection[QualityRule] = ()
    ) -> float:
        """Return the fraction of texts that `rule` rejects among those that pass `preceding_rules`."""
        remaining = {
            failed: count
            for failed, count in self.outcomes.items()
            if failed.isdisjoint(preceding_rules)
        }
        return sum(
            count for failed, count in remaining.items() if rule in failed
        ) / max(sum(remaining.values()), 1)

    def cost(self, rule: QualityRule, computed_metrics: Collection[str] = ()) -> float:
        """Return the rule's marginal cost in seconds per text, given that `computed_metrics` are already available."""
        new_probes = set(_select_probes(rule.measures, self.seconds)) - set(
            _select_probes(computed_metrics, self.seconds)
        )
        return sum(map(self.seconds.get, new_probes), _COMPARISON_SECONDS)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    report: Sequence[str] = (),
    sample_rows: int = 5000,
    probes: Sequence[Probe] = PROBES,
) -> DataFrame:
    """Order the rules using a sample of about `sample_rows` texts, then apply them to every row. See `apply_rules`."""
    profile = profile_rules(docs, rules, text_column, sample_rows, probes)
    return apply_rules(
        docs,
        order_rules_by_efficiency(rules, profile, report),
        text_column,
        keep,
        report,
        probes,
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    text_column: str = "text",
    sample_rows: int = 5000,
    probes: Sequence[Probe] = PROBES,
) -> RuleProfile:
    """Profile every rule on a random sample, collecting only one row per combination of failed rules to the driver."""
    _validate_metrics(rules, (), probes)
    sample_df = docs.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
    failure_columns = [f"failed_{i}" for i in range(len(rules))]
    timing_columns = [f"seconds_{i}" for i in range(len(probes))]
    schema = ", ".join(
        [
            *(f"{name} boolean" for name in failure_columns),
            *(f"{name} double" for name in timing_columns),
        ]
    )
    profiled_df = with_computed_columns(
        sample_df,
        to_valid_utf8(text_column),
        partial(_profile_batch, rules, probes),
        schema,
        keep=[],
    )
    totals_df = profiled_df.groupBy(*failure_columns).agg(
        F.count("*").alias("texts"),
        *(F.sum(name).alias(name) for name in timing_columns),
    )
    rows = totals_df.filter("texts > 0").collect()
    num_texts = max(sum(row.texts for row in rows), 1)
    return RuleProfile(
        {
            frozenset(
                rule for rule, name in zip(rules, failure_columns) if row[name]
            ): row.texts
            for row in rows
        },
        {
            probe: sum(row[name] for row in rows) / num_texts
            for probe, name in zip(probes, timing_columns)
        },
    )


def order_rules_by_efficiency(
    rules: Sequence[QualityRule],
    profile: RuleProfile,
    computed_metrics: Collection[str] = (),
) -> list[QualityRule]:
    """Order rules greedily by rejection rate per unit cost, assuming `computed_metrics` are available for every text.

    Ties, such as rules that rejected nothing in the sample, are broken by lower cost and then by input order.
    """
    ordered, remaining, computed_metrics = [], list(rules), set(computed_metrics)

    def compute_priority(rule: QualityRule) -> tuple[float, float]:
        cost = profile.cost(rule, computed_metrics)
        return profile.rejection_rate(rule, ordered) / cost, -cost

    while remaining:
        remaining.remove(best := max(remaining, key=compute_priority))
        ordered.append(best)
        computed_metrics |= best.measures
    return ordered


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    report: Sequence[str] = (),
    probes: Sequence[Probe] = PROBES,
) -> DataFrame:
    """Apply the rules in order and return the `keep` columns (default all), `report` metrics, `kept` and `rejected_by`.

    `rejected_by` is the name of the first failed rule; later rules are skipped for that text. Null text is treated as
    empty, so all its metrics are 0. Rows are evaluated independently with no shuffle, so duplicate rows and rows with a
    null id are all returned. Texts are never truncated.
    """
    _validate_metrics(rules, report, probes)
    schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean", "rejected_by string"]
    )
    return with_computed_columns(
        docs,
        to_valid_utf8(text_column),
        partial(_apply_rule_cascade, rules, report, probes),
        schema,
        keep,
    )


def _apply_rule_cascade(
    rules: Sequence[QualityRule],
    report: Sequence[str],
    probes: Sequence[Probe],
    texts: pa.Array,
) -> list[pa.Array]:
    metrics = {}
    is_passing = np.ones(len(texts), bool)
    rejected_by = np.full(len(texts), None, object)

    def compute_missing_metrics(names: Iterable[str]) -> None:
        for probe in _select_probes(set(names) - set(metrics), probes):
            for name, counts in zip(
                probe.measures, probe.compute(texts.filter(is_passing)), strict=True
            ):
                metrics[name] = np.zeros(len(texts), np.int64)
                metrics[name][is_passing] = counts

    compute_missing_metrics(report)
    for rule in rules:
        if not is_passing.any():
            break
        compute_missing_metrics(rule.measures)
        failed = is_passing & rule.fails(metrics)
        rejected_by[failed], is_passing[failed] = rule.name, False
    return [
        *(pa.array(metrics[name]) for name in report),
        pa.array(is_passing),
        pa.array(rejected_by, pa.string()),
    ]


def _profile_batch(
    rules: Sequence[QualityRule], probes: Sequence[Probe], texts: pa.Array
) -> list[np.ndarray]:
    metrics, timings = {}, []
    for probe in probes:
        probe.compute(
            pa.array(["A first call loads code, which is no part of the cost."])
        )
        start_time = time.process_time()
        metrics.update(zip(probe.measures, probe.compute(texts), strict=True))
        timings.append(
            np.full(len(texts), (time.process_time() - start_time) / len(texts))
        )
    return [*(rule.fails(metrics) for rule in rules), *timings]


def _select_probes(
    metric_names: Collection[str], probes: Iterable[Probe]
) -> list[Probe]:
    return [
        probe for probe in probes if not set(metric_names).isdisjoint(probe.measures)
    ]


def _validate_metrics(
    rules: Sequence[QualityRule], report: Sequence[str], probes: Sequence[Probe]
) -> None:
    available_metrics = {name for probe in probes for name in probe.measures}
    if (
        unknown_metrics := set(report).union(*(rule.measures for rule in rules))
        - available_metrics
    ):
        raise ValueError(f"No probe measures {', '.join(sorted(unknown_metrics))}")
