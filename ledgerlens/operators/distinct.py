"""Exact distinct counts for groups that overlap, such as saved filters or levels of a roll-up.

Counting each group by itself would copy a row for every group it is in.  Here
rows carry a tag instead, which stands for all the groups they are in, and each
key collects the tags of its rows.  As many keys have the same tags, they are
counted by those, and only the few combinations are taken apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store


def tag_of(groups: str) -> Column:
    """The tag of a list of groups."""
    return F.xxhash64(groups).alias("tag")


def keys_with_tags(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each combination of the keys once, with the tags of its rows; stored, as each key is then counted by itself."""
    return store(rows.groupBy(*keys).agg(F.collect_set("tag").alias("tags")), "tagged-keys")


def count_by_group(keyed: DataFrame, key: str, groups: DataFrame, name: str) -> DataFrame:
    """(group, name): how many values of a key are in each group; NULL is no value.

    ``groups`` has the list of groups that each tag stands for.
    """
    combinations = (keyed.where(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"))
                    .groupBy("tags").agg(F.count(F.lit(1)).alias(name)))
    return (combinations.select("tags", name, F.explode("tags").alias("tag")).join(groups, "tag")
            .select("tags", name, F.explode("groups").alias("group")).distinct()
            .groupBy("group").agg(F.sum(name).alias(name)))
