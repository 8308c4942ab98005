import pytest
from pyspark.sql import Window
from pyspark.sql.functions import spark_partition_id

from ordermill.operators.gather import split_hot_keys, is_first_occurrence
from tests.support import collect_multiset, create_df, get_physical_plan


@pytest.mark.parametrize("hot_key", [0, None])
def test_isolates_hot_key_and_partitions_remaining_rows_by_key(
    spark, configure, hot_key
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = [0, None, *range(1, 40)] * 2 + [hot_key] * 20
    df = create_df(
        spark, "key bigint, place int", [(key, index) for index, key in enumerate(keys)]
    )
    partitioned_df, hot_df = split_hot_keys(df, "key")
    assert collect_multiset(hot_df, "key") == {(hot_key,): 22}
    assert collect_multiset(partitioned_df) + collect_multiset(
        hot_df
    ) == collect_multiset(df)
    assert set(
        collect_multiset(partitioned_df.select("key", spark_partition_id())).values()
    ) == {2}


def test_detecting_hot_keys_from_another_dataframe_preserves_all_rows(spark):
    df = spark.range(50)
    partitioned_df, hot_df = split_hot_keys(df, "id", counted=spark.range(49, 51))
    assert collect_multiset(hot_df) == {(49,): 1}
    assert collect_multiset(partitioned_df) + collect_multiset(
        hot_df
    ) == collect_multiset(df)


@pytest.mark.parametrize("size", [0, 100])
def test_empty_hot_key_branch_is_pruned_from_plan(spark, size):
    partitioned_df, hot_df = split_hot_keys(spark.range(size), "id")
    combined_df = partitioned_df.unionByName(hot_df.distinct())
    assert "Aggregate" not in get_physical_plan(combined_df)
    assert combined_df.count() == size


def test_is_first_occurrence_flags_one_row_per_duplicate_group(spark):
    distinct_rows = [(1, "a"), (1, "A"), (1, None), (None, "a"), (None, None)]
    df = create_df(spark, "key int, value string", distinct_rows * 3)
    flagged_df = df.withColumn(
        "is_first", is_first_occurrence(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_multiset(
        flagged_df.filter("is_first"), "key", "value"
    ) == dict.fromkeys(distinct_rows, 1)
