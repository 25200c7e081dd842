"""Feature blocks: named columns assembled into one vector, and blocks merged side by side.

A *block* is a DataFrame keyed by ``listing_id`` with a label and named feature columns.
Its *feature map* is the ordered name list; slot ``i`` of the assembled vector is named
by entry ``i``. Sparse tag counts enter as a ``CountVectorizerModel`` built from a
fixed vocabulary, so the whole assembly stays in the JVM, row by row.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls (and NaN) of ``columns`` become 0.0; the label is never filled here."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                         F.lit(0.0)) for c in columns})


def assemble_vector(df: DataFrame, columns: list[str], tokens: str | None = None,
                    vocabulary: list[str] | None = None, prefix: str = "tag_",
                    out: str = "feature_vector") -> tuple[DataFrame, list[str]]:
    """Assemble ``columns`` (nulls as 0), then token counts over ``vocabulary`` (in list
    order), into ``out``. Returns the frame and the slot names."""
    filled = fill_zero(df, columns)
    inputs = list(columns)
    names = list(columns)
    if tokens is not None and vocabulary:
        counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens, outputCol="_tag_counts")
        filled = counter.transform(filled)
        inputs.append("_tag_counts")
        names += [f"{prefix}{t}" for t in vocabulary]
    assembled = VectorAssembler(inputCols=inputs, outputCol=out).transform(filled)
    return assembled.drop("_tag_counts"), names


def vector_entries(df: DataFrame, key: str, vector: str, names: list[str]) -> DataFrame:
    """Non-zero slots of a vector column in long form ``(key, ix, name, value)``."""
    name_arr = F.array(*[F.lit(n) for n in names])
    exploded = df.select(key, F.posexplode(vector_to_array(F.col(vector))).alias("ix", "value"))
    return exploded.filter(F.col("value") != 0.0).select(
        key, F.col("ix").cast("int"), F.element_at(name_arr, F.col("ix") + 1).alias("name"), "value")


def merged_names(first: list[str], second: list[str]) -> list[str]:
    """Feature map of two blocks side by side: the second's indices follow the first's.
    A name in both blocks is rejected."""
    clash = sorted(set(first) & set(second))
    if clash:
        raise ValueError(f"feature names present in both blocks: {clash}")
    return list(first) + list(second)
