"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_col

# Characters removed at both ends by ``normalize_token``: spaces, tabs, line breaks and the other
# ASCII white-space characters.
_EDGE_SPACE = r"^\s+|\s+$"


def lower_trim(s) -> Column:
    """Lower-case and remove leading and trailing space characters (U+0020 only).

    Tabs and inner characters stay, so ``'pending\\t'`` is unchanged apart from case.
    """
    return F.lower(F.trim(as_col(s)))


def normalize_token(s, missing: str = "unknown") -> Column:
    """Turn free text into a token of ``a-z`` and ``_``.

    NULL gives ``missing``; otherwise the text is lower-cased, white space is removed at both ends,
    and every remaining character outside ``a-z`` becomes one ``_``.
    """
    c = as_col(s)
    stripped = F.regexp_replace(F.lower(c), _EDGE_SPACE, "")
    return F.coalesce(F.regexp_replace(stripped, "[^a-z]", "_"), F.lit(missing))


def char_length(s) -> Column:
    """Length in Unicode characters, not bytes."""
    return F.char_length(as_col(s))
