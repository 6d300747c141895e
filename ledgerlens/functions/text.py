"""Text normalisation that Spark SQL has no built-in for.

Unicode composition (NFC) is not a Spark SQL function, so market names are
normalised by an Arrow-batched pandas UDF.  Callers apply it to the distinct
spellings only (a table bounded by the number of spellings), never per line.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDF so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _market_key(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip()).casefold()


@F.pandas_udf(StringType())
def market_key(texts: pd.Series) -> pd.Series:
    """Strip surrounding white space, compose to NFC and case-fold."""
    return texts.map(_market_key)
