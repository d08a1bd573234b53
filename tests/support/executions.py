"""Capture the query plans a code block executes, using the session's SQL status store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class PlanOperator(NamedTuple):
    """An operator in an executed plan, with its output row count for Parquet scans (else 0)."""

    description: str
    n_rows: int


@contextmanager
def executed_steps(spark: SparkSession) -> Iterator[list[PlanOperator]]:
    """Yield a list that is populated on exit with the operators of all queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        n_retained = status_store.executionsCount()
        return (
            status_store.executionsList(n_retained - 1, 1).head().executionId()
            if n_retained
            else -1
        )

    first_execution_id = get_latest_execution_id() + 1
    operators = []
    yield operators
    for execution_id in range(first_execution_id, get_latest_execution_id() + 1):
        metrics_text = status_store.executionMetrics(execution_id).mkString(
            "", ";", ";"
        )
        metric_values = dict(re.findall(r"(\d+) -> ([\d,]+);", metrics_text))
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            n_rows = 0
            if node.name().startswith("Scan parquet"):
                for metric in as_java(node.metrics()):
                    if metric.name() == "number of output rows":
                        n_rows = int(
                            metric_values.get(str(metric.accumulatorId()), "0").replace(
                                ",", ""
                            )
                        )
            operators.append(PlanOperator(node.desc(), n_rows))
