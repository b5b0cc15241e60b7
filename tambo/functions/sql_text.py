"""SQL text (DuckDB dialect) for the column rules, used to state reference queries in tests."""

from __future__ import annotations


def trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def number(c: str) -> str:
    """The trimmed text as a double when it is a number, else NULL."""
    t = trimmed(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


def code(c: str, width: int) -> str:
    """Trimmed, one trailing '.0' removed, left-padded with zeros to `width`, never truncated."""
    t = f"regexp_replace({trimmed(c)}, '\\.0$', '')"
    return f"(CASE WHEN length({t}) >= {width} THEN {t} ELSE lpad({t}, {width}, '0') END)"


def pct(part: str, total: str) -> str:
    return f"(CASE WHEN {total} = 0 THEN 0.0 ELSE {part} * 100.0 / {total} END)"


UBIGEO = (f"(CASE WHEN DEPARTAMENTO_EJECUTORA IS NULL OR PROVINCIA_EJECUTORA IS NULL OR DISTRITO_EJECUTORA IS NULL "
          f"THEN NULL ELSE {code('DEPARTAMENTO_EJECUTORA', 2)} || {code('PROVINCIA_EJECUTORA', 2)} || "
          f"{code('DISTRITO_EJECUTORA', 2)} END)")
