from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillbook.llm.tables import group_round_robin, range_sort_by_id
from tillbook.session import summary_frame


@pytest.mark.parametrize("least_tasks, tasks", [(12, 12), (1, 8)])
def test_round_robin_balances_partitions_without_splitting_groups(
    spark, least_tasks, tasks
):
    df = spark.range(240).select((F.col("id") % 24 - 5).alias("bucket"))
    sizes_df = group_round_robin(df, "bucket", least_tasks).applyInArrow(
        lambda group: pa.table({"size": [len(group)]}), "size bigint"
    )
    group_counts = Counter(
        map(tuple, sizes_df.select(F.spark_partition_id(), "size").collect())
    )
    assert group_counts == {
        (partition_id, 10): 24 // tasks for partition_id in range(tasks)
    }


@pytest.mark.parametrize("ids", [[], [7], [2**63 - 1, 0, -(2**63), 2**63 - 2, -1]])
def test_range_sort_handles_small_inputs_and_extreme_ids(spark, ids):
    df = summary_frame(spark, zip(ids), "doc_id bigint")
    assert [row.doc_id for row in range_sort_by_id(df, "doc_id").collect()] == sorted(
        ids
    )


def test_range_sort_balances_partitions_for_skewed_ids(spark):
    ids = [*range(10**15, 10**15 + 4000), *(n**3 for n in range(-2000, 2000))]
    sorted_df = range_sort_by_id(
        summary_frame(spark, zip(ids), "doc_id bigint"), "doc_id"
    )
    actual_ids, partition_ids = zip(
        *sorted_df.select("doc_id", F.spark_partition_id()).collect()
    )
    assert list(actual_ids) == sorted(ids)
    assert all(
        700 < partition_ids.count(partition_id) < 1300 for partition_id in range(8)
    )
