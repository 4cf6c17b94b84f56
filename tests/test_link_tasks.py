"""Tests that linking similar texts keeps the rows per task bounded. The texts are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from millwright.operators.edit_distance import link_similar_texts
from millwright.session import with_settings
from millwright.workspace import stage
from tests.support import make_df, reference_connected_components

TASK_ROWS = 20_000


@pytest.mark.parametrize(
    ("n_notes", "n_tickets"), [(20, 100), (1, 1000)], ids=["compared", "spelled_out"]
)
def test_links_per_task_are_bounded(spark, n_notes, n_tickets):
    session = with_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.millwright.taskRows": str(TASK_ROWS),
        },
    )
    notes = [
        hashlib.sha256(bytes([index])).hexdigest()[:20] for index in range(n_notes)
    ]
    texts = [f"{note} {ticket:03}" for note in notes for ticket in range(n_tickets)]
    links_df = link_similar_texts(
        stage(make_df(session, "id BIGINT, text STRING", enumerate(texts)))
    )
    links_df = stage(links_df.withColumn("task", F.spark_partition_id()))
    links_per_task = [
        n_links for _, n_links in links_df.groupBy("task").count().collect()
    ]
    assert max(links_per_task) < min(2 * TASK_ROWS, 0.75 * sum(links_per_task))
    assert [
        len(component)
        for component in reference_connected_components(
            links_df.drop("task").distinct().collect()
        )
    ] == [n_tickets] * n_notes
