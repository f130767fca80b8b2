"""Pass a caller's columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

PASSTHROUGH_COL = "carried"


def carry(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into the ``carried`` struct and select it with ``working_cols``."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return rows.select(struct("*").alias(PASSTHROUGH_COL), *aliased_cols)


def restore_columns(rows: DataFrame, *new_cols: str) -> DataFrame:
    """Unpack the passthrough columns and append ``new_cols``, replacing any of the same name."""
    names = [
        name
        for name in rows.schema[PASSTHROUGH_COL].dataType.names
        if name.lower() not in new_cols
    ]
    return rows.select(
        *(col(PASSTHROUGH_COL)[name].alias(name) for name in names), *new_cols
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    expanded = carry(rows, fields=struct_col).select(PASSTHROUGH_COL, "fields.*")
    return restore_columns(expanded, *expanded.columns[1:])
