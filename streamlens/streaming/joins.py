"""Key salting for skewed stream-stream joins."""

import json
import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, desc, lit, try_element_at

from streamlens.session import get_task_count
from streamlens.sinks.folder import JobFolder

_MAX_HOT_KEYS = 64
_SALTS_PER_SHARE = 8
_DEFAULT_SALTS = 8


def compute_salts_by_key(folder: JobFolder, backlog_df: DataFrame, key: str) -> Column:
    """Return the number of salts that ``salted_join`` should use for each value of the integer column ``key``.

    The hottest keys in ``backlog_df`` get salts in proportion to their share of its rows, so only their matches on the
    other side are replicated. If the backlog is empty, every key gets a small default count. Join state cannot be
    repartitioned, so the counts are computed on the first start and persisted in the job folder.
    """
    num_tasks = get_task_count(folder.spark)

    def build_salt_config() -> str:
        if not (total_rows := backlog_df.count()):
            return json.dumps([min(num_tasks, _DEFAULT_SALTS), []])
        key_counts_df = backlog_df.dropna(subset=key).groupBy(key).count()
        hot_key_counts = (
            key_counts_df.orderBy(desc("count"), key).limit(_MAX_HOT_KEYS).collect()
        )
        salts_by_key = {
            value: min(
                num_tasks, math.ceil(_SALTS_PER_SHARE * num_tasks * count / total_rows)
            )
            for value, count in hot_key_counts
        }
        return json.dumps([1, [pair for pair in salts_by_key.items() if pair[1] > 1]])

    default_salts, hot_key_salts = json.loads(
        folder.remembered("salts", build_salt_config)
    )
    return (
        coalesce(_lookup_by_key(hot_key_salts, key), lit(default_salts))
        if hot_key_salts
        else lit(default_salts)
    )


def _lookup_by_key(pairs: Sequence[Sequence[int]], key: str) -> Column:
    lookup_map = create_map(
        *(lit(number).cast("long") for number in chain.from_iterable(pairs))
    )
    return try_element_at(lookup_map, col(key)).cast("int")
