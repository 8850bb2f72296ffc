"""Text cleaning rules of the staging layer.

Trimming strips spaces and other Unicode space separators (category Zs, which includes the
no-break space) at both ends, but not tabs or line breaks. Null stays null everywhere.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode space separator (general category Zs): the characters trimming removes.
SPACE_SEPARATORS = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(ch) == "Zs")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip Unicode space separators at both ends (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(SPACE_SEPARATORS))


def lower_trim(c) -> Column:
    return F.lower(trim_spaces(c))


def upper_trim(c) -> Column:
    return F.upper(trim_spaces(c))


def blank_to_null(c) -> Column:
    """Trimmed text, or null when trimming leaves nothing."""
    t = trim_spaces(c)
    return F.when(t != "", t)


def title_case(c) -> Column:
    """Trim, lower-case, then upper-case the first character of each space-separated word.

    Words are split on single spaces only, so inner runs of spaces survive and letters
    after '-', apostrophes or '/' stay lower-case. `initcap` implements exactly this rule
    on the JVM: it lower-cases the whole string and title-cases the first letter after
    each space.
    """
    return F.initcap(trim_spaces(c))


# Cleaning rules by name, as used by `normalise_categoricals`.
RULES = {
    "title": title_case,
    "lower": lower_trim,
    "upper": upper_trim,
    "blank_to_null": blank_to_null,
    "trim": trim_spaces,
}


def normalise_categoricals(df, rules: dict):
    """`df` with each column in `rules` cleaned by its rule ('title', 'lower', 'upper',
    'blank_to_null' or 'trim'), in place and in one projection."""
    return df.withColumns({c: RULES[rule](c) for c, rule in rules.items()})
