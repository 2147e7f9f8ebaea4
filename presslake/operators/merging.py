"""Classification of merge actions: insert, update, delete or keep."""

from pyspark.sql import Column
from pyspark.sql.functions import when

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
KEEP = "keep"


def merge_action(
    exists_before: Column, exists_after: Column, is_unchanged: Column
) -> Column:
    """Return the merge action for a key, or null if it exists neither before nor after."""
    return (
        when(exists_before & exists_after, when(is_unchanged, KEEP).otherwise(UPDATE))
        .when(exists_after, INSERT)
        .when(exists_before, DELETE)
    )
