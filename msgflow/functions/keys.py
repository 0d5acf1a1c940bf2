"""Text keys as the source writes them: parts joined by '#'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "#"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_key(*parts) -> Column:
    """Join parts with '#'; a null part is written as the text 'null'.

    ``concat_ws`` would skip nulls, so each part is coalesced first.
    """
    items = []
    for i, p in enumerate(parts):
        if i:
            items.append(F.lit(SEPARATOR))
        items.append(F.coalesce(_c(p), F.lit("null")))
    return F.concat(*items)


def split_key(key) -> Column:
    """Cut a key at every '#', then drop empty parts at the end.

    This is the splitter the source's daily path uses: 'A#' gives ['A'],
    '#B' gives ['', 'B'], '#' gives [] and a key without '#' is one part.
    """
    k = _c(key)
    stripped = F.regexp_replace(k, r"#+\z", "")
    return (
        F.when(k.isNull(), F.lit(None))
        .when(~k.contains(SEPARATOR), F.array(k))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR, -1))
    )
