"""Map-side deduplication before a shuffle."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct


def drop_duplicates_within_batches(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per key in each Arrow batch. Only the key columns leave the JVM.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a hot key are shuffled
    to one task. Running this first reduces them to one row per few thousand input rows.
    """

    @pandas_udf("boolean")
    def is_first(batch: pd.DataFrame) -> pd.Series:
        return ~batch.duplicated()

    return df.filter(is_first.asNondeterministic()(struct(*keys)))
