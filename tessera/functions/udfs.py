"""Python UDF versions of the order-size and status rules.

They give the same answers as the built-in expressions in ``labels`` and ``text`` and exist for
comparison and as the extension point for logic Spark's built-ins cannot express. The built-ins stay
inside generated JVM code; a row-at-a-time UDF ships every row to a Python worker, and a pandas UDF
ships Arrow batches. Each UDF body is self-contained, so executors need not import this package.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.udf(StringType())
def order_size_udf(amount):
    """Row at a time: small below 100, medium below 500, else large; NULL stays NULL."""
    if amount is None:
        return None
    if amount < 100:
        return "small"
    if amount < 500:
        return "medium"
    return "large"


@F.pandas_udf(StringType())
def order_size_pandas_udf(amount: pd.Series) -> pd.Series:
    """Arrow batches, upper bounds inclusive: small up to 100, medium up to 500, else large."""
    import numpy as np

    labels = np.where(amount <= 100, "small", np.where(amount <= 500, "medium", "large"))
    return pd.Series(labels, index=amount.index, dtype=object).where(amount.notna(), None)


@F.udf(StringType())
def normalize_status_udf(s):
    """Row at a time: NULL gives 'unknown'; else lower-case, strip white space at both ends, and
    turn every character outside a-z into '_'."""
    import re

    if s is None:
        return "unknown"
    return re.sub(r"[^a-z]", "_", re.sub(r"^\s+|\s+$", "", s.lower(), flags=re.ASCII))


@F.pandas_udf(StringType())
def normalize_status_pandas_udf(s: pd.Series) -> pd.Series:
    """The same rule on Arrow batches."""
    out = s.str.lower().str.replace(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$", "", regex=True)
    out = out.str.replace(r"[^a-z]", "_", regex=True)
    return out.where(s.notna(), "unknown")
