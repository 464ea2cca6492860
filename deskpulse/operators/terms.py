"""Text normalization and tokenization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from deskpulse.functions.sql import literal

_TERM_PATTERN = literal(r"[\p{L}\p{M}\p{Nd}]++")


def normalize_text(text_col: str) -> Column:
    """Normalize a text column to Unicode NFC and lowercase it.

    Spark has no built-in Unicode normalization, so this step runs as a pandas UDF on Arrow batches.
    """

    @pandas_udf("string")
    def normalize_batch(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFC", value).lower(),
            na_action="ignore",
        )

    return normalize_batch(text_col)


def with_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``terms``: the normalized text tokenized into runs of letters, marks and digits, in order."""
    return df.withColumn("_folded", normalize_text(text_col)).selectExpr(
        "* EXCEPT (_folded)",
        f"regexp_extract_all(coalesce(_folded, ''), {_TERM_PATTERN}, 0) AS terms",
    )
