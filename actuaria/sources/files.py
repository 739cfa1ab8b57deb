"""File sources and sinks, and nested-record flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.sources.tables import conform


#: Text passes through unchanged: doubled quotes, outer white space and line breaks inside a value included.
CSV_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV with a header line by column name, with the declared types; a missing column fails."""
    return conform(spark.read.options(**CSV_FORMAT, multiLine=True).csv(path), schema, path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, read back from ``path``.

    Later passes then read the stored rows instead of recomputing the plan.
    """
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header line; nested columns are written as JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.select(cols).write.mode(mode).options(**CSV_FORMAT).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines with ISO dates; null fields are written, not dropped."""
    (df.write.mode(mode).option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd")
     .json(path))


def flatten_struct(df: DataFrame, sep: str = "_") -> DataFrame:
    """Turn nested struct fields into ``parent_child`` columns, recursively."""
    cols = []

    def walk(prefix: str, path: str, dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f"{prefix}{sep}{f.name}" if prefix else f.name, f"{path}.`{f.name}`" if path else f"`{f.name}`",
                     f.dataType)
        else:
            cols.append(F.col(path).alias(prefix))

    for f in df.schema.fields:
        walk(f.name, f"`{f.name}`", f.dataType)
    return df.select(cols)


def explode_records(df: DataFrame, array_col: str, meta: list[str], position: str = "posicion") -> DataFrame:
    """One row per element of ``array_col`` with its 1-based position and the parent fields.

    Null or empty arrays give no row. Elements that are structs become columns.
    """
    exploded = df.select(*meta, F.posexplode(array_col).alias("_pos", "_item"))
    item_type = exploded.schema["_item"].dataType
    item_cols = ([F.col(f"_item.`{f.name}`").alias(f.name) for f in item_type.fields]
                 if isinstance(item_type, T.StructType) else [F.col("_item").alias(array_col)])
    return exploded.select(*meta, (F.col("_pos") + 1).cast("int").alias(position), *item_cols)
