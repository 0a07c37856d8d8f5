"""Text expressions for city lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions.common import col_of

# Leading or trailing Unicode white space: the characters Python's ``str.isspace``
# accepts, i.e. ASCII white space, the separators \x1c-\x1f, U+0085 and every Unicode
# space, line or paragraph separator. ``trim`` removes only ASCII spaces.
_SPACE_CLASS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_EDGE_SPACE_PATTERN = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

COMMENT_PREFIX = "#"


def clean_line(line) -> Column:
    """Strip leading and trailing Unicode white space; inner text is kept as is."""
    return F.regexp_replace(col_of(line), _EDGE_SPACE_PATTERN, "")


def line_kind(cleaned) -> Column:
    """``blank``, ``comment`` or ``name`` for a cleaned city-list line."""
    c = col_of(cleaned)
    return (F.when(c == "", F.lit("blank"))
            .when(c.startswith(COMMENT_PREFIX), F.lit("comment"))
            .otherwise(F.lit("name")))
