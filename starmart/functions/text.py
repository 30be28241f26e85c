"""Text tidying expressions, all built from JVM-side Spark functions.

``strip`` removes the same characters as Python's ``str.strip()`` and ``title_case``
follows the rule of ``str.title()``: each maximal run of cased letters gets an
upper-case first letter and a lower-case rest, while every other character is kept.
Spark's ``trim`` (spaces only) and ``initcap`` (words split on spaces only) differ
from both, so they are not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: the ASCII controls \t..\r,
# the separators \x1c-\x1f, NEL (\x85) and every Zs/Zl/Zp character.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+\z"

# Cased letters: upper, lower and title case.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_RUNS_PATTERN = rf"[{_CASED}]+|[^{_CASED}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def title_case(c: Column | str) -> Column:
    """Capitalise each run of cased letters and lower-case the rest of the run."""
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS_PATTERN), 0)
    return F.array_join(
        F.transform(
            runs,
            lambda run: F.when(
                run.rlike(rf"^[{_CASED}]"),
                F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
            ).otherwise(run),
        ),
        "",
    )


def canonical_lga(c: Column | str) -> Column:
    """Canonical LGA name: stripped and title-cased; NULL when nothing is left."""
    tidy = title_case(strip(c))
    return F.when(tidy == "", F.lit(None).cast("string")).otherwise(tidy)


# English month names in calendar order; a month also matches its first three
# letters, and September also matches 'Sept'.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH_EXTRA_ALIASES = {"sept": 9}


def month_number(c: Column | str) -> Column:
    """Month number 1-12 of a stripped, case-insensitive month name or abbreviation."""
    key = F.lower(strip(c))
    expr = None
    for number, name in enumerate(MONTH_NAMES, start=1):
        cond = (key == name.lower()) | (key == name[:3].lower())
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    for alias, number in MONTH_EXTRA_ALIASES.items():
        expr = expr.when(key == alias, F.lit(number))
    return expr.otherwise(F.lit(None).cast("int"))


def month_name(number: Column) -> Column:
    """Full English month name of a month number."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), number)
