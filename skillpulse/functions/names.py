"""Display-name helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def python_title(col: Column | str) -> Column:
    """Title case where a letter is upper-cased after any non-letter, lower-cased otherwise.

    Unlike ``initcap`` this treats '-', '.', digits and other symbols as word
    breaks (``scikit-learn`` becomes ``Scikit-Learn``).
    """
    s = F.col(col) if isinstance(col, str) else col
    n = F.length(s)
    chars = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.when(
            (i == 1) | ~F.substring(s, i - 1, 1).rlike(r"^\p{L}$"), F.upper(F.substring(s, i, 1))
        ).otherwise(F.lower(F.substring(s, i, 1))),
    )
    return F.when(s.isNull(), None).when(n == 0, F.lit("")).otherwise(F.array_join(chars, ""))
