"""Company-name comparison.

Names are compared after lower-casing, trimming and removing one legal or
descriptive suffix per rule, applied once each in a fixed order, so that
``Acme Pvt Ltd`` becomes ``acme pvt`` (the ``ltd`` rule runs first).  The
fallback similarity is the Ratcliff/Obershelp ratio of Python's ``difflib``,
computed in an Arrow-batched pandas UDF; it is asymmetric, so the profile name
always goes first.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import col_, collapse_ws, strip_ws

# Suffix rules, applied in this order, each at most once (end-anchored).
COMPANY_SUFFIX_RULES = [
    r",?\s+inc\.?$",
    r",?\s+llc\.?$",
    r",?\s+ltd\.?$",
    r",?\s+corp\.?$",
    r",?\s+corporation$",
    r",?\s+co\.?$",
    r",?\s+company$",
    r",?\s+limited$",
    r",?\s+gmbh$",
    r",?\s+ag$",
    r",?\s+sa$",
    r",?\s+plc$",
    r",?\s+pvt\.?\s+ltd\.?$",
    r",?\s+private\s+limited$",
    r",?\s+technologies$",
    r",?\s+solutions?$",
    r",?\s+software$",
    r",?\s+group$",
    r",?\s+holdings?$",
    r"\s+\(.*?\)$",
]

# Groups of names that denote one company.
COMPANY_ALIAS_GROUPS = [
    ["meta", "facebook", "meta platforms"],
    ["alphabet", "google", "alphabet inc"],
    ["x", "twitter", "x corp"],
]


def normalize_company(name) -> Column:
    """Lower, trim, strip suffixes in order, collapse whitespace; NULL as ''."""
    n = F.lower(strip_ws(F.coalesce(col_(name), F.lit(""))))
    for rule in COMPANY_SUFFIX_RULES:
        n = F.regexp_replace(n, "(?iU)" + rule, "")
    return collapse_ws(n)


def alias_group_of(norm) -> Column:
    """Index of the alias group holding the normalised name, else NULL."""
    expr = None
    for idx, names in enumerate(COMPANY_ALIAS_GROUPS):
        cond = col_(norm).isin(names)
        expr = F.when(cond, F.lit(idx)) if expr is None else expr.when(cond, F.lit(idx))
    return expr


def ratio(a: str, b: str) -> float:
    """Ratcliff/Obershelp similarity of ``a`` against ``b`` (difflib)."""
    return difflib.SequenceMatcher(None, a, b).ratio()


@F.pandas_udf(T.DoubleType())
def similarity_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`ratio`; a NULL on either side gives NULL."""
    return pd.Series([None if x is None or y is None else ratio(x, y) for x, y in zip(a, b)],
                     dtype="float64")
