"""Unicode-aware trimming and case mapping.

Spark's ``trim`` strips only the ASCII space. Cleansed text must lose every
leading and trailing Unicode white-space character, so trimming passes an
explicit character list to ``btrim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: TAB, LF, VT, FF, CR, SPACE, NEXT LINE,
# NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD to HAIR SPACE (U+2000-U+200A),
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def clean_text(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def lower_clean(col: Column | str) -> Column:
    """Trim, then lower-case (locale-free Unicode mapping)."""
    return F.lower(clean_text(col))


def upper_clean(col: Column | str) -> Column:
    """Trim, then upper-case (locale-free Unicode mapping)."""
    return F.upper(clean_text(col))
