"""Column profiles of tables: rows, NULLs, blanks, distinct values and ranges."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.NumericType):
        return "number"
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "time"
    return "text" if isinstance(data_type, T.StringType) else "other"


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table, also of empty ones.

    Every row is turned into one value per column, and equal values of a column are counted
    before they are shuffled.  All other figures come from those counts, so a value that
    fills a column costs one row per task, and exact distinct counts hold no set in memory.
    NaN is one value and is left out of ranges; 0.0 and -0.0 are the same; blank texts are
    empty or hold only spaces, tabs and line breaks.
    """
    spark = next(iter(tables.values())).sparkSession
    values = []
    for name, df in tables.items():
        fields = []
        for field in df.schema.fields:
            value = F.col(f"`{field.name}`")
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                value = value.cast("double") + F.lit(0.0)  # turns -0.0 into 0.0
            fields.append(F.struct(F.lit(field.name).alias("column_name"), F.lit(_kind(field.dataType)).alias("kind"),
                                   value.cast("string").alias("value")))
        values.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*fields))))
    counts = (reduce(DataFrame.unionByName, values).groupBy("table_name", "column_name", "kind", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    value, kind, n = F.col("value"), F.col("kind"), F.col("n")
    number = F.when((kind == "number") & (value != "NaN"), value.try_cast("double"))
    time = F.when(kind == "time", value.try_cast("timestamp_ntz"))
    found = counts.groupBy("table_name", "column_name").agg(
        F.sum(n).alias("rows"), F.sum(F.when(value.isNull(), n)).alias("nulls"),
        F.sum(F.when((kind == "text") & value.rlike(r"\A[ \t\r\n]*\z"), n)).alias("blanks"),
        F.count(value).alias("distinct_values"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"),
        F.min(time).alias("min_time"), F.max(time).alias("max_time"))
    columns = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns],
                                    "table_name string, column_name string")
    return columns.join(found, ["table_name", "column_name"], "left").fillna(
        0, ["rows", "nulls", "blanks", "distinct_values"])
