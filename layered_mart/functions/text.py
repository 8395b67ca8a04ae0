"""Text normalisation for matching inconsistently entered names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def folded(text: Column | str) -> Column:
    """Trim spaces, lowercase and normalise text to Unicode NFC, preserving accents and inner spaces.

    Spark has no Unicode normalisation, so this uses a pandas UDF: apply it to distinct values only.
    """

    def normalise(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFC", value.strip(" ").lower()),
            na_action="ignore",
        )

    return pandas_udf(normalise, StringType())(text)
