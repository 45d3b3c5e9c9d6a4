"""Text clean-up for free-text columns such as city."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (space, tab, no-break space, ...).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Alternating runs of letters, with their combining marks, and of anything else.
_LETTER_RUNS = r"(\p{L}[\p{L}\p{M}]*|\P{L}+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def normalize_city(c) -> Column:
    """Strip outer white space, then capitalise every run of letters.

    The first letter of each run of letters is upper-cased and the rest
    lower-cased, so '\\tnavi-MUMBAI ' becomes 'Navi-Mumbai' and "o'FALLON"
    becomes "O'Fallon".  Applying it twice changes nothing.
    """
    def opening(run: Column) -> Column:
        # A letter without a single upper-case form, such as the German sharp s, stays.
        first = F.substring(run, 1, 1)
        return F.when(F.char_length(F.upper(first)) == 1, F.upper(first)).otherwise(first)

    runs = F.regexp_extract_all(strip_unicode_space(c), F.lit(_LETTER_RUNS), 1)
    titled = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(opening(run), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.array_join(titled, "")
