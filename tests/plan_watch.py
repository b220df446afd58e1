"""Helpers for recording the query plans a job executes and detecting operators that do not scale."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.streaming import DataStreamWriter

_JOB_NAME_CONF = "tests.watched.job"
_BANNED_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|\w*EvalPython|\w+In(Arrow|Pandas)|Join Cross"
)
# Aggregates keyed by tracking_id or invoice_line_id are excluded: they stay at fact-table cardinality.
_ROW_REDUCING_OPERATORS = re.compile(
    r"\w*Aggregate\(keys?=\[(?![^\]]*(tracking_id|invoice_line_id)#)"
    r"|TakeOrdered|\w*Limit|LocalTableScan|Range"
)


@dataclass
class PlanNode:
    text: str
    depth: int
    children: list[PlanNode] = field(default_factory=list)

    def subtree(self) -> Iterator[PlanNode]:
        yield self
        for child in self.children:
            yield from child.subtree()

    def has_fact_rows(self) -> bool:
        """Return whether scanned rows reach this node without being aggregated or limited."""
        from_scan = not self.children or any(
            child.has_fact_rows() for child in self.children
        )
        return from_scan and not _ROW_REDUCING_OPERATORS.match(self.text)


def nodes(plan: str) -> list[PlanNode]:
    """Parse a plan string into a list of operators, each linked to its children."""
    parsed: list[PlanNode] = []
    for indent, text in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?[~!]?(.+)$", plan, re.MULTILINE
    ):
        node = PlanNode(text, len(indent))
        if parent := next(
            (
                candidate
                for candidate in reversed(parsed)
                if candidate.depth < node.depth
            ),
            None,
        ):
            parent.children.append(node)
        parsed.append(node)
    return parsed


def find_plan_violations(plan: str) -> list[str]:
    """Return the plan's Python UDF operators, cross joins and single-partition windows over fact rows."""

    def is_single_partition_window(node: PlanNode) -> bool:
        shuffle = next(
            (
                descendant
                for descendant in node.subtree()
                if descendant.text.startswith("Exchange")
            ),
            node,
        )
        is_single_partition = (
            "SinglePartition" in shuffle.text and shuffle.has_fact_rows()
        )
        return node.text.startswith("Window ") and is_single_partition

    return [
        node.text[:200]
        for node in nodes(plan)
        if _BANNED_OPERATORS.match(node.text) or is_single_partition_window(node)
    ]


def create_tracked_session(spark: SparkSession, job_name: str) -> SparkSession:
    """Create a session whose plans, including streaming micro-batches, are recorded under ``job_name``."""
    session = spark.newSession()
    session.conf.set(_JOB_NAME_CONF, job_name)
    return session


@contextmanager
def recorded_plans() -> Iterator[dict[str, list[str]]]:
    """Record the plan of every DataFrame written, staged, streamed or collected in the block, keyed by job."""
    plans: dict[str, list[str]] = defaultdict(list)

    def wrap_action(action):
        def record_and_run(instance, *args, **kwargs):
            df = instance if isinstance(instance, DataFrame) else instance._df
            execution = df._jdf.queryExecution()
            plan = (
                execution.analyzed() if df.isStreaming else execution.executedPlan()
            ).toString()
            plans[df.sparkSession.conf.get(_JOB_NAME_CONF, "")].append(plan)
            return action(instance, *args, **kwargs)

        return record_and_run

    actions = {
        DataFrame: ("collect", "toArrow"),
        DataFrameWriter: ("parquet", "save", "saveAsTable"),
        DataStreamWriter: ("start",),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield plans


def _iter_operators(plan) -> Iterator:
    """Yield a plan's executed operators across all AQE query stages. Reused operators are yielded once."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_operators(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_operators(plan.plan())
    else:
        yield plan
        for i in range(plan.children().size()):
            yield from _iter_operators(plan.children().apply(i))


@dataclass
class ExecutionMetrics:
    """Scan and shuffle metrics for a DataFrame that has already been collected."""

    rows: DataFrame

    def _total(self, node_prefix: str, metric: str, column: str) -> int:
        operators = _iter_operators(self.rows._jdf.queryExecution().executedPlan())
        candidates = (
            operator
            for operator in operators
            if operator.nodeName().startswith(node_prefix)
        )
        matching = (
            operator for operator in candidates if column in operator.schemaString()
        )
        return sum(operator.metrics().apply(metric).value() for operator in matching)

    def files_read(self, with_column: str) -> int:
        return self._total("Scan parquet", "numFiles", with_column)

    def rows_read(self, with_column: str) -> int:
        return self._total("Scan parquet", "numOutputRows", with_column)

    def rows_shuffled(self, with_column: str) -> int:
        return self._total("Exchange", "shuffleRecordsWritten", with_column)
