"""Run every data-quality rule and decide whether the data may be published."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tallyhouse.audits import checks
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.json_text import to_json
from tallyhouse.functions.votes import in_periods
from tallyhouse.keys import MUNICIPALITY_KEY, PERIOD_KEY, Period
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.layouts import STAGED
from tallyhouse.warehouse import Warehouse

ERROR, WARNING = "error", "warning"
EXAMPLES_PER_RULE = 5


class Check(NamedTuple):
    """A function that finds violating rows, and the severity of each `rule` that it can report.

    When a single period is validated, `period_rules` count only rows from that period or its municipalities.
    Set `period_only` if the check reports only period rules and its rows include the period key, so that
    other periods are not scanned.
    """

    find: Callable[[Warehouse], DataFrame]
    severities: Mapping[str, str]
    period_rules: Sequence[str] = ()
    period_only: bool = False


_COMPLETENESS_RULES = ("state_missing", "sections_missing")
_ROLLUP_RULES = (
    "votes_state",
    "turnout_state",
    "votes_municipality",
    "turnout_municipality",
)
_MISSING_GEOMETRY_RULES = ("unmatched", "no_polygon")


def _with_shared_vote_counts(
    check_fn: Callable[..., DataFrame],
) -> Callable[[Warehouse], DataFrame]:
    return partial(check_fn, count_votes=checks.shared_vote_counts)


CHECKS = (
    Check(_with_shared_vote_counts(checks.section_balance), {"section_balance": ERROR}),
    Check(checks.zone_balance, {"zone_balance": ERROR}),
    Check(
        _with_shared_vote_counts(checks.unique_keys),
        {f"unique_{layout.table}": ERROR for layout in STAGED},
    ),
    Check(
        _with_shared_vote_counts(checks.value_domains),
        {"office_domain": ERROR, "non_negative": ERROR},
    ),
    Check(
        checks.section_candidates,
        {"candidate_unknown": ERROR, "candidate_untallied": WARNING},
    ),
    Check(
        _with_shared_vote_counts(checks.completeness),
        dict.fromkeys(_COMPLETENESS_RULES, ERROR),
        _COMPLETENESS_RULES,
        period_only=True,
    ),
    Check(checks.shares_total, {"shares_total": ERROR}),
    Check(
        checks.crosswalk,
        dict.fromkeys([*_MISSING_GEOMETRY_RULES, "duplicate_match"], ERROR),
        _MISSING_GEOMETRY_RULES,
    ),
    Check(
        checks.level_sums,
        dict.fromkeys(_ROLLUP_RULES, ERROR),
        _ROLLUP_RULES,
        period_only=True,
    ),
    Check(
        checks.party_total, {"party_total": WARNING}, ["party_total"], period_only=True
    ),
)


class RuleResult(NamedTuple):
    rule: str
    severity: str
    violations: int
    examples: list[str]


class QualityReport(NamedTuple):
    results: list[RuleResult]

    @property
    def failed_rules(self) -> list[str]:
        """The violated rules that block publication. Warnings are non-blocking."""
        return self._violated(ERROR)

    @property
    def warnings(self) -> list[str]:
        return self._violated(WARNING)

    @property
    def passed(self) -> bool:
        return not self.failed_rules

    def as_table(self, spark: SparkSession) -> DataFrame:
        schema = "rule string, severity string, violations bigint, examples array<string>, gate_passed boolean"
        return create_literal_df(
            spark, [(*result, self.passed) for result in self.results], schema
        )

    def _violated(self, severity: str) -> list[str]:
        return sorted(
            result.rule
            for result in self.results
            if result.violations and result.severity == severity
        )


class _ViolationSummary(NamedTuple):
    """A rule's violation count and examples for one period, or for the whole store if `period` is None."""

    rule: str
    period: Period | None
    violations: int
    examples: list[str]


def run_quality_gate(
    warehouse: Warehouse, gate_checks: Sequence[Check] = CHECKS
) -> QualityReport:
    """Run all checks concurrently, without stopping at a violated rule. Extend `gate_checks` to add custom checks.

    Violating rows are aggregated on the fly. Only a count and a few examples are kept per rule.
    """
    return _build_report(
        gate_checks,
        _run_checks(
            warehouse, [check._replace(period_rules=()) for check in gate_checks]
        ),
    )


def run_period_gates(
    warehouse: Warehouse,
    periods: Sequence[Period],
    gate_checks: Sequence[Check] = CHECKS,
) -> dict[Period, QualityReport]:
    """Return a quality report for each period, ignoring other periods' violations of period-scoped rules.

    All other rules still cover the whole store. The checks run once, regardless of the number of periods.
    """
    for period in periods:
        warehouse.config.require(period)
    summaries = _run_checks(
        warehouse,
        [
            _restrict_to_periods(check, periods) if check.period_only else check
            for check in gate_checks
        ],
    )
    return {
        period: _build_report(
            gate_checks,
            [summary for summary in summaries if summary.period in (None, period)],
        )
        for period in periods
    }


def _restrict_to_periods(check: Check, periods: Sequence[Period]) -> Check:
    """Filter a check to `periods`. The predicate is pushed down to its scans for partition pruning."""
    return check._replace(
        find=lambda warehouse: check.find(warehouse).filter(in_periods(periods))
    )


def _run_checks(
    warehouse: Warehouse, gate_checks: Sequence[Check]
) -> list[_ViolationSummary]:
    # Use one thread per check, because some start by blocking on the shared vote counts.
    jobs = [partial(_summarise_violations, check, warehouse) for check in gate_checks]
    summaries_per_check = run_concurrently(
        warehouse.spark, jobs, at_once=max(len(jobs), 1)
    )
    return [summary for summaries in summaries_per_check for summary in summaries]


def _build_report(
    gate_checks: Sequence[Check], summaries: Sequence[_ViolationSummary]
) -> QualityReport:
    severities = {
        rule: severity
        for check in gate_checks
        for rule, severity in check.severities.items()
    }
    # Undeclared rules default to ERROR so that their violations cannot pass silently.
    severities |= {
        summary.rule: ERROR for summary in summaries if summary.rule not in severities
    }

    def build_rule_result(rule: str) -> RuleResult:
        rule_summaries = [summary for summary in summaries if summary.rule == rule]
        examples = [
            example for summary in rule_summaries for example in summary.examples
        ][:EXAMPLES_PER_RULE]
        return RuleResult(
            rule,
            severities[rule],
            sum(summary.violations for summary in rule_summaries),
            examples,
        )

    return QualityReport([build_rule_result(rule) for rule in severities])


def _summarise_violations(
    check: Check, warehouse: Warehouse
) -> list[_ViolationSummary]:
    """Count a check's violations and collect example rows for each rule and period.

    Each task assigns a rule's rows round-robin to `EXAMPLES_PER_RULE` buckets. Only a count and one row
    per bucket are shuffled, so a single task can merge them all.
    """
    keys = ["rule", "period"]
    bucket_id = struct(
        spark_partition_id(), monotonically_increasing_id() % EXAMPLES_PER_RULE
    )
    buckets_df = (
        _explode_violations_by_period(check, warehouse)
        .sortWithinPartitions(*keys)
        .withColumn("pile", bucket_id)
        .groupBy(*keys, "pile")
        .agg(count("*").alias("violations"), first("row").alias("row"))
        .coalesce(1)
    )
    examples = transform(
        F.slice(collect_list("row"), 1, EXAMPLES_PER_RULE), lambda row: to_json(row)
    )
    return [
        _ViolationSummary(*row)
        for row in buckets_df.groupBy(*keys)
        .agg(F.sum("violations"), sort_array(examples))
        .collect()
    ]


def _explode_violations_by_period(check: Check, warehouse: Warehouse) -> DataFrame:
    """Return each violating `row` and its `rule` once per affected `period`. A null period means all periods."""
    violations_df = check.find(warehouse).withColumn("row", struct("*"))
    is_period_scoped = (
        col("rule").isin(*check.period_rules) if check.period_rules else lit(False)
    )
    if set(PERIOD_KEY) <= set(violations_df.columns):
        return violations_df.withColumn(
            "period", when(is_period_scoped, struct(*PERIOD_KEY))
        )
    if not check.period_rules:
        return violations_df.withColumn("period", lit(None).cast("int"))
    municipality_periods_df = warehouse["zone_totals"].select(
        *MUNICIPALITY_KEY, *alias_columns(scoped=lit(True), period=struct(*PERIOD_KEY))
    )
    joined_df = null_safe_join(
        violations_df.withColumn("scoped", is_period_scoped),
        municipality_periods_df.distinct(),
        [*MUNICIPALITY_KEY, "scoped"],
        "left",
    )
    return joined_df.filter("NOT scoped OR period IS NOT NULL")
