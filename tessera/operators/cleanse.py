"""Row-preserving cleansing operators over whole DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import TEXT_WIDTH


def conform(df: DataFrame, schema: T.StructType, text_width: int | None = TEXT_WIDTH
            ) -> DataFrame:
    """Fit rows to a declared table: column order, types and text width.

    Columns are cast to the declared types (a value that does not convert
    raises, whatever the ANSI setting) and, unless ``text_width`` is None,
    text longer than it raises, as inserting into the declared table would.
    """
    source_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = F.col(field.name)
        if source_types.get(field.name) == field.dataType:
            checked = src
        else:
            cast = src.try_cast(field.dataType)
            checked = F.when(src.isNotNull() & cast.isNull(), F.raise_error(
                F.lit(f"{field.name}: value does not convert to {field.dataType.simpleString()}"))
            ).otherwise(cast)
        if text_width is not None and isinstance(field.dataType, T.StringType):
            checked = F.when(F.length(src) > text_width, F.raise_error(
                F.lit(f"{field.name}: text over {text_width} characters"))).otherwise(checked)
        cols.append(checked.cast(field.dataType).alias(field.name))
    return df.select(*cols)
