"""Change types for rows of a merged table, relative to its initial load."""

from pyspark.sql import Column
from pyspark.sql.functions import when

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def change_type_after_upsert(previous_change_type: Column) -> Column:
    """Return the change type of an upserted row, given its previous change type (null for a new key)."""
    return when(previous_change_type.isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
