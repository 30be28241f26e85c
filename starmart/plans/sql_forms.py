"""SQL spellings (DuckDB dialect) of the package's text and rounding rules.

Used to write the reference SQL that tests compare each query with.
"""

from __future__ import annotations

_WS = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title_sql(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '[{_CASED}]+|[^{_CASED}]+'), "
            f"lambda w: CASE WHEN regexp_matches(w, '^[{_CASED}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')")


def canonical_sql(x: str) -> str:
    return f"nullif({title_sql(strip_sql(x))}, '')"


def zero_to_one_sql(x: str) -> str:
    return f"(CASE WHEN {x} = 0 THEN 1 ELSE {x} END)"


def round2_sql(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]


def month_number_sql(x: str) -> str:
    key = f"lower({strip_sql(x)})"
    arms = " ".join(f"WHEN {key} IN ('{m}', '{m[:3]}') THEN {i}" for i, m in enumerate(MONTHS, start=1))
    return f"(CASE {arms} WHEN {key} = 'sept' THEN 9 END)"
