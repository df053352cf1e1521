"""Table-level validation and profiling."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.errors import ValidationError
from stockflow.functions.columns import quoted


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise a single ``ValidationError`` listing any missing required columns."""
    if missing := [column for column in required if column not in df.columns]:
        raise ValidationError(f"{table_name} lacks columns: {', '.join(missing)}")


def validate_table(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``ValidationError`` if the table is missing required columns or is empty."""
    require_columns(df, required, table_name)
    if df.isEmpty():
        raise ValidationError(f"{table_name} has no rows")


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, row count and non-null count, using a single scan."""
    column_stats = (
        F.struct(F.lit(name), F.lit(data_type), F.count("*"), F.count(quoted(name)))
        for name, data_type in df.dtypes
    )
    profile = df.agg(F.array(*column_stats).alias("columns"))
    return profile.select(
        F.inline("columns").alias(
            "column_name", "data_type", "row_count", "non_null_count"
        )
    )
