"""Name matching: a comparison form that ignores letter case, accents and spacing.

Spark has no Unicode normalisation function, so the form is computed by a
vectorised pandas UDF (Arrow batches); it is a per-value helper only, and all
matching is done by Spark joins on its result.  The UDF is built in a closure
so that it ships to the executors by value and needs no installed package
there.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@lru_cache(maxsize=1)
def match_form():
    """The UDF: compatibility decomposition, combining marks removed, lower-cased, no whitespace."""
    def form(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(value: str) -> str:
            decomposed = unicodedata.normalize("NFKD", value)
            kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return "".join(kept.lower().split())

        return names.map(one, na_action="ignore")

    return F.pandas_udf(form, T.StringType())


def match_form_col(c: Column | str) -> Column:
    return match_form()(F.col(c) if isinstance(c, str) else c)
