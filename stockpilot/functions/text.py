"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by `strip_space`: ASCII white space (tab, line feed,
# vertical tab, form feed, carriage return, space), the file/group/record/unit
# separators 0x1C-0x1F, next line 0x85, and the Unicode space separators and
# line/paragraph separators (no-break space, ogham space mark, en quad through
# hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space).
SPACE_CLASS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_EDGE_SPACE = f"^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Spark's ``trim`` removes only the ASCII space, so tabs and no-break spaces
    would survive it. Case and inner spaces are kept; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def digits_to_long(col: Column | str) -> Column:
    """Read text as a whole number when, stripped, it is only the digits 0-9.

    Anything else (blank, ``N/A``, signs, decimals, overflow) becomes null
    rather than failing the job.
    """
    s = strip_space(col)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def lenient_long(col: Column | str) -> Column:
    """Coerce text such as ``"12.7"`` to a whole number by truncation.

    Unparsable text becomes null. A straight cast of ``"12.7"`` to bigint
    would give null, so the value goes through double first.
    """
    c = F.col(col) if isinstance(col, str) else col
    return strip_space(c.cast("string")).try_cast("double").try_cast("bigint")
