"""Text normalisation expressions.

Spark's ``trim`` only removes ASCII spaces and ``initcap`` starts a new word
only after a space, so both are rebuilt here from regular expressions that
follow the cleaning rules: strip any Unicode white space, and start a word at
every letter that follows a non-letter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around values: tab, line feed, vertical tab, form
# feed, carriage return, the information separators U+001C..U+001F, space,
# next line (U+0085), no-break space, and the other Unicode space, line and
# paragraph separators (U+1680, U+2000..U+200A, U+2028, U+2029, U+202F,
# U+205F, U+3000).  This is the set Python's str.isspace accepts.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# Whole-value placeholders that mean "no value", matched after title-casing.
NULL_SENTINELS = ("(Null)", "Unknown", "U", "", "None", "Na", "N/A", "nan")

# Display labels of the stored location-type values (stored -> label).
LOCATION_TYPE_LABELS = {"Outside": "Outdoors", "Inside": "Indoors"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode included."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


# Private-use characters used while title-casing: MARK plus a space is put
# before every word-starting letter that follows a non-space non-letter, so
# Spark's initcap (which starts words after spaces only) capitalises it; any
# MARK already in the text is first escaped as MARK ESCAPE and restored after.
_MARK = "\ue000"
_ESCAPE = "\ue001"
_WORD_AFTER_OTHER = r"[^\p{L} ]\p{L}"


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    A word begins at a letter that starts the value or follows a non-letter,
    so ``GROCERY/BODEGA`` gives ``Grocery/Bodega`` and ``1st`` gives ``1St``.
    Non-letters are unchanged; null stays null.

    Spark's ``initcap`` starts words only after spaces, which agrees with the
    rule whenever no letter follows another non-letter; other values get a
    marked space before each such letter, go through ``initcap``, and lose
    the marks again.  Everything stays in generated JVM code.
    """
    c = _col(c)
    escaped = F.replace(c, F.lit(_MARK), F.lit(_MARK + _ESCAPE))
    marked = F.regexp_replace(escaped, r"([^\p{L} ])(?=\p{L})", "$1" + _MARK + " ")
    unmarked = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    restored = F.replace(unmarked, F.lit(_MARK + _ESCAPE), F.lit(_MARK))
    return F.when(~c.rlike(_WORD_AFTER_OTHER), F.initcap(c)).otherwise(restored)


def normalize_text(c: Column | str) -> Column:
    """Strip, then title-case."""
    return title_case(strip_ws(c))


def null_if_sentinel(c: Column | str, sentinels=NULL_SENTINELS) -> Column:
    """Null when the whole value equals one of ``sentinels`` (case-sensitive)."""
    c = _col(c)
    return F.when(~c.isin(list(sentinels)), c)


def canonicalize(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace values found in ``mapping``; other values pass through."""
    c = _col(c)
    expr = None
    for source, target in mapping.items():
        expr = (F.when(c == source, F.lit(target)) if expr is None
                else expr.when(c == source, F.lit(target)))
    return c if expr is None else expr.otherwise(c)


def display_label(c: Column | str, labels: dict[str, str] = LOCATION_TYPE_LABELS) -> Column:
    """Dashboard label of a stored location type: title-cased, then relabelled."""
    return canonicalize(title_case(_col(c)), labels)
