"""Correlations are exact regardless of partitioning, and per-task input size stays bounded."""

import math
import random
import uuid
from itertools import combinations

import pandas as pd
import pytest

from flowsieve.operators.correlation import correlations
from flowsieve.session import TASK_ROWS_KEY, settings
from flowsieve.sources.tables import create_small_dataframe
from tests.support.compare import assert_rows


@pytest.mark.parametrize("n_rows", [400, 1200])
def test_regroup_task_count_scales_with_row_count(spark, at_any_size, n_rows):
    df = spark.range(n_rows).selectExpr("id AS a", "-id AS b", "0 AS c")
    expected = [
        ("a", "b", n_rows, -1.0, -1.0),
        ("a", "c", n_rows, None, None),
        ("b", "c", n_rows, None, None),
    ]
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    cells_per_task = 200
    with settings(
        spark,
        {TASK_ROWS_KEY: str(cells_per_task), "spark.sql.adaptive.enabled": "false"},
    ):
        result_df = correlations(df, df.columns)
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert_rows(result_df, expected)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group)))
    *_, regroup_stage_id, _ = sorted(last_job.stageIds)
    assert (
        tracker.getStageInfo(regroup_stage_id).numTasks == 3 * n_rows / cells_per_task
    )


def test_ties_get_the_same_rank_across_partitions(spark, at_any_size):
    rng = random.Random(0)
    columns = ["count", "rank", "value"]
    finite_rows = [
        (
            rng.choice([0.0, -0.0, 0.0, 5.0]),
            float(rng.randrange(-3, 9)),
            rng.expovariate(0.1),
        )
        for _ in range(80)
    ]
    finite_rows += finite_rows[:21]
    excluded_rows = [(None, 1.0, 1.0), (5.0, math.nan, 1.0), (5.0, 1.0, -math.inf)]
    df = create_small_dataframe(
        spark, finite_rows + excluded_rows, "count double, rank double, value double"
    )

    pandas_df = pd.DataFrame(finite_rows, columns=columns)
    pearson = pandas_df.corr()
    spearman = pandas_df.rank().corr()
    assert_rows(
        correlations(df, columns),
        [
            (a, b, len(finite_rows), pearson[a][b], spearman[a][b])
            for a, b in combinations(columns, 2)
        ],
    )
