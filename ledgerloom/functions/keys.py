"""Row-key derivation for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def padded_key(parts: Sequence[tuple[Column | str, int]], sep: str = "#",
               pad: str = "0") -> Column:
    """Join key parts, each left-padded with ``pad`` to its width, with ``sep``.

    ``parts`` is a list of (column, width). A part that is null or longer than
    its width rejects the row: the key is null. Non-string parts are cast to
    their plain decimal text first.
    """
    texts, ok = [], F.lit(True)
    for c, width in parts:
        col = F.col(c) if isinstance(c, str) else c
        text = col.cast("string")
        ok = ok & text.isNotNull() & (F.length(text) <= width)
        texts.append(F.lpad(text, width, pad))
    return F.when(ok, F.concat_ws(sep, *texts))


def joined_key(*parts: Column | str, sep: str = "#") -> Column:
    """Plain concatenation of key parts with ``sep``; null if any part is null."""
    cols = [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    out = cols[0]
    for c in cols[1:]:
        out = F.concat(out, F.lit(sep), c)
    return out
