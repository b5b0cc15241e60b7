"""Column expressions shared by every job.

All helpers return a `Column` built from Spark built-ins, so they stay inside
whole-stage code generation. None of them raises on dirty input: Spark runs in
ANSI mode, so every cast goes through a `try_` form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
# Plain decimal text, as found in landed CSV lines: no exponent.
DECIMAL_PATTERN = r"[+-]?\d+(\.\d+)?"

# Spanish month names, January to December, used by the time dimension.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

UNKNOWN_LABEL = "No Especificado"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole text matches `pattern`; NULL stays NULL.

    `\\z` anchors at the very end, so a trailing newline does not slip through
    the way it would with `$`.
    """
    return col_of(c).rlike(f"^(?:{pattern})\\z")


# Unicode white space: tab to carriage return, space, next line, no-break space, and the
# Unicode space separators, line and paragraph separators.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (tabs and Unicode spaces too).

    A character-set trim, not a regular expression, so it stays cheap in generated code.
    """
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def is_blank(c: str | Column) -> Column:
    """NULL, empty or white space only. Never NULL itself."""
    c = col_of(c)
    return c.isNull() | (trim_ws(c) == "")


def blank_to_null(c: str | Column, tokens: Sequence[str] = ()) -> Column:
    """White-space-only text and any of `tokens` become NULL; other values are kept as stored."""
    c = col_of(c)
    missing = is_blank(c)
    if tokens:
        missing = missing | trim_ws(c).isin(list(tokens))
    return F.when(~missing, c)


def to_number(c: str | Column, pattern: str = NUMBER_PATTERN, dtype: str = "double") -> Column:
    """Lenient numeric read: the trimmed text when it is a number, else NULL.

    Text such as 'nan', 'S/D', '1.234,50' or blank gives NULL rather than NaN or an error.
    """
    c, t = col_of(c), trim_ws(c)
    # Most numbers have no white space around them and are read without trimming.
    return F.when(full_match(c, pattern), c.try_cast(dtype)).when(full_match(t, pattern), t.try_cast(dtype))


def to_int(c: str | Column) -> Column:
    """Trimmed text read as a whole number (bigint), NULL when it is not one."""
    t = trim_ws(c)
    return F.when(full_match(t, r"[+-]?\d+"), t.try_cast("long"))


def normalize_text(c: str | Column, case: str | None = "upper") -> Column:
    t = trim_ws(c)
    if case == "upper":
        return F.upper(t)
    if case == "lower":
        return F.lower(t)
    return t


def normalize_code(c: str | Column, width: int) -> Column:
    """Trim, drop one trailing '.0', left-pad with zeros to `width`; never truncates."""
    t = trim_ws(c)
    t = F.when(F.endswith(t, F.lit(".0")), F.substring(t, F.lit(1), F.length(t) - 2)).otherwise(t)
    return F.lpad(t, F.greatest(F.length(t), F.lit(width)), "0")


def compose_key(parts: Sequence[str | Column], widths: Sequence[int], missing: str | None = None) -> Column:
    """Join normalized code parts; NULL if any part is NULL unless `missing` fills it."""
    cols = []
    for p, w in zip(parts, widths):
        n = normalize_code(p, w)
        cols.append(F.coalesce(n, F.lit(missing)) if missing is not None else n)
    return F.concat(*cols)


def ubigeo_from_parts(dep: str | Column = "DEPARTAMENTO_EJECUTORA",
                      prov: str | Column = "PROVINCIA_EJECUTORA",
                      dist: str | Column = "DISTRITO_EJECUTORA",
                      missing: str | None = None) -> Column:
    """Six-digit place code: department + province + district, two digits each."""
    return compose_key([dep, prov, dist], [2, 2, 2], missing)


def fingerprint(cols: Sequence[str]) -> Column:
    """128 bits that rows equal in `cols` share (NULL equals NULL), as a struct of two numbers.

    Two different rows share them with a chance of one in 10^38. Grouping by two numbers takes far less memory than
    grouping by dozens of texts.
    """
    # Hashing passes over NULLs, so where they are is hashed first, once for both numbers.
    values = [F.col(f"`{c}`") for c in cols]
    values.insert(0, F.xxhash64(*[v.isNull() for v in values]))
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("b"), *values).alias("b"))


def extract_pattern(c: str | Column, regex: str) -> Column:
    """First match of `regex`, NULL when there is none (unlike `regexp_extract`, which gives '')."""
    return F.regexp_substr(col_of(c), F.lit(regex))


def first_four_digits(c: str | Column) -> Column:
    """The first four consecutive digits anywhere in the text, as int (NULL when none)."""
    return F.regexp_extract(col_of(c), r"(\d{4})", 1).try_cast("int")


def first_year(c: str | Column) -> Column:
    """First run of exactly four digits, as int."""
    return F.regexp_extract(col_of(c), r"(?<!\d)(\d{4})(?!\d)", 1).try_cast("int")


def map_values(c: str | Column, mapping: dict) -> Column:
    """Code to label through a literal map; unmapped codes give NULL."""
    kv = []
    for k, v in mapping.items():
        kv += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*kv), col_of(c))


_DAY_FIRST = r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?"
_ISO = r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})"


def _ts_from_groups(t: Column, pattern: str, order: tuple[int, int, int]) -> Column:
    """Build a zone-less timestamp from regex groups; impossible dates give NULL."""
    g = [F.regexp_extract(t, f"^{pattern}$", i) for i in range(1, 7)]
    y, m, d = (g[order[0]].try_cast("int"), g[order[1]].try_cast("int"), g[order[2]].try_cast("int"))
    hh = F.when(g[3] == "", F.lit(0)).otherwise(g[3].try_cast("int"))
    mi = F.when(g[4] == "", F.lit(0)).otherwise(g[4].try_cast("int"))
    ss = F.when(g[5] == "", F.lit(0)).otherwise(g[5].try_cast("int"))
    return F.when(full_match(t, pattern),
                  F.try_make_timestamp_ntz(y, m, d, hh, mi, ss.cast("decimal(8,6)")))


def parse_day_first(c: str | Column) -> Column:
    """'d/M/yyyy' or 'd/M/yyyy H:mm:ss' (one- or two-digit fields) to timestamp_ntz; else NULL."""
    return _ts_from_groups(trim_ws(c), _DAY_FIRST, (2, 1, 0))


def parse_iso_then_day_first(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss', else a day-first date; NULL when neither parses."""
    t = trim_ws(c)
    return F.coalesce(_ts_from_groups(t, _ISO, (0, 1, 2)), _ts_from_groups(t, _DAY_FIRST, (2, 1, 0)))


def date_from_parts(year: str | Column, month: str | Column, day: str | Column | int = 1) -> Column:
    """Calendar date from parts; invalid parts give NULL."""
    d = F.lit(day) if isinstance(day, int) else col_of(day)
    return F.try_to_date(F.concat_ws("-", col_of(year).cast("string"), col_of(month).cast("string"),
                                     d.cast("string")), "yyyy-M-d")


def month_name(month: str | Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), col_of(month))


def period_label(month: str | Column, prefix: str, months_per_period: int) -> Column:
    """'T', 'S' or 'B' + ((month - 1) div n + 1): quarter, half-year, two-month period."""
    m = col_of(month)
    return F.concat(F.lit(prefix), (F.floor((m - 1) / months_per_period) + 1).cast("string"))


def round_half_even(x: str | Column, places: int = 2) -> Column:
    """Round half to even at `places` decimals (banker's rounding, as pandas does)."""
    return F.bround(col_of(x), places)


def to_money(x: str | Column) -> Column:
    """Amount as decimal(38,2), rounded half to even first (a plain cast would round half up)."""
    return F.bround(col_of(x), 2).cast("decimal(38,2)")


def execution_rate(num: str | Column, den: str | Column, places: int | None = None,
                   default: float | None = None) -> Column:
    """num / den * 100 where den > 0; optionally rounded half to even; `default` elsewhere."""
    n, d = col_of(num), col_of(den)
    rate = n / d * 100
    if places is not None:
        rate = F.bround(rate, places)
    out = F.when(d > 0, rate)
    if default is not None:
        out = out.otherwise(F.lit(default))
    return out


def band(x: str | Column, edges: Sequence[tuple[str, float, str]], otherwise: str) -> Column:
    """Label by thresholds: edges are (op, bound, label) tried in order, op one of '>', '>=', '<='."""
    x = col_of(x)
    expr = None
    for op, bound, label in edges:
        cond = {">": x > bound, ">=": x >= bound, "<=": x <= bound, "<": x < bound}[op]
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def pct(part: str | Column, total: str | Column) -> Column:
    """part / total * 100, 0 when total is 0 or NULL."""
    p, t = col_of(part), col_of(total)
    return F.when(F.coalesce(t, F.lit(0)) == 0, F.lit(0.0)).otherwise(p.cast("double") / t * 100)


def calendar_attributes(month: str | Column) -> dict[str, Column]:
    """Spanish month name, its first three letters, and quarter, half-year and two-month labels."""
    return {"nombre_mes": month_name(month), "nombre_corto_mes": F.substring(month_name(month), 1, 3),
            "trimestre": period_label(month, "T", 3), "semestre": period_label(month, "S", 6),
            "bimestre": period_label(month, "B", 2)}
