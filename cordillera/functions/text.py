"""Text cleaning expressions: strip, title case, accent folding and code padding."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case letters that decompose into a base letter plus combining marks, and their base letters,
# position by position. Folding upper-cases first, so only upper case is needed; combining marks left
# by already-decomposed text are removed separately.
_BASES = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xC0, 0x2000))
          if unicodedata.category(c) == "Lu" and unicodedata.normalize("NFD", c)[0] != c}
ACCENTED_UPPER, BASE_UPPER = "".join(_BASES), "".join(_BASES.values())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, NULL when nothing is left."""
    return F.nullif(strip(c), F.lit(""))


def title_case(c: Column | str) -> Column:
    """Each run of letters gets an upper-case first letter and a lower-case rest.

    `cía-ltda s.a.` gives `Cía-Ltda S.A.`: a letter after any non-letter starts a new run,
    unlike `initcap`, which only splits on spaces.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.when(_col(c).isNotNull(), F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def fold_accents(c: Column | str) -> Column:
    """Trimmed, upper-cased, accents and other combining marks removed (` Manabí ` gives `MANABI`)."""
    upper = F.upper(strip(c))
    return F.regexp_replace(F.translate(upper, ACCENTED_UPPER, BASE_UPPER), r"\p{M}+", "")


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to `width`; longer text is never cut (`9` gives `09`, `123` stays)."""
    v = _col(c)
    return F.when(F.length(v) >= width, v).otherwise(F.lpad(v, width, "0"))
