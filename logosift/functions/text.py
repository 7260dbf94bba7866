"""String Column helpers that follow Python's text semantics where jobs need them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: ASCII white space, the
# information separators 0x1c-0x1f and Unicode space separators.
PY_SPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)


def py_strip(col: Column) -> Column:
    """Remove leading and trailing white space the way ``str.strip()`` does."""
    return F.regexp_replace(col, f"^{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+$", "")


def utf8_text(binary_col: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(binary_col.cast("string"))
