"""Text keys for titles.

Unicode normalization and full case folding have no built-in Spark function,
so they run as a small Arrow-batched pandas UDF; everything else stays in
Spark expressions. This module is pickled by value, so executors run the UDF
without needing the package installed on their Python path.
"""

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITESPACE = re.compile(r"\s+")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_title_text(title: str | None) -> str | None:
    """NFC, full case folding, white-space runs collapsed to one space, trimmed."""
    if title is None:
        return None
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", title).casefold())
    return _WHITESPACE.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def _normalize_titles(titles: pd.Series) -> pd.Series:
    return titles.map(normalize_title_text, na_action="ignore")


def normalized_title(title: Column) -> Column:
    """Column form of :func:`normalize_title_text`."""
    return _normalize_titles(title)


@F.pandas_udf(T.StringType())
def _fold_texts(texts: pd.Series) -> pd.Series:
    nfc = unicodedata.normalize
    return texts.map(lambda text: nfc("NFC", nfc("NFC", text).casefold()), na_action="ignore")


def folded_text(text: Column) -> Column:
    """Text in NFC with full case folding, so that only real differences of letters remain."""
    return _fold_texts(text)
