"""Text helpers with JavaScript's notion of whitespace and length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as JavaScript's String.prototype.trim sees it: ASCII blanks,
# tabs and line breaks, every Unicode separator, and the byte-order mark.
WS = r"[\s\p{Z}\x{FEFF}]"
# The same set as characters, for the (regex-free) character-set trim:
# tab, line feed, vertical tab, form feed, carriage return, space, U+0085
# is not included, no-break space, ogham space mark, U+2000..U+200A,
# line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space and the byte-order mark.
WS_CHARS = ("\t\n\x0b\x0c\r \xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000\ufeff")


def js_trim(s: Column) -> Column:
    """Trim edge whitespace, tabs and line breaks included."""
    return F.trim(s, F.lit(WS_CHARS))


def js_ltrim(s: Column) -> Column:
    return F.ltrim(s, F.lit(WS_CHARS))


def blank_to_null(s: Column) -> Column:
    """Trim, then turn an empty result into NULL."""
    t = js_trim(s)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units, as JavaScript's ``length`` counts."""
    astral = F.regexp_replace(s, r"[^\x{10000}-\x{10FFFF}]", "")
    return F.length(s) + F.length(astral)
