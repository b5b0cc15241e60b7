"""Landed ledger CSV files held as raw lines: header checks and header-aware parsing.

Each file is parsed with its own header (separator, column order and names
differ by year), values go to columns by name, and files are stacked by name.
Headers are one row per file and are joined back onto the data lines, so a
file's lines never need to sit together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambo.functions.columns import DECIMAL_PATTERN, full_match, trim_ws
from tambo.operators.joins import join_small

# The year column as some files spell it after a wrong decoding, and its proper name.
MISDECODED_YEAR = "AÃ‘O_DOC"
YEAR = "ANO_DOC"
REQUIRED = ["ANO_DOC", "MES_DOC", "NIVEL_GOBIERNO", "SEC_EJEC", "FUENTE_FINANCIAMIENTO", "RUBRO",
            "MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO"]
CONSOLIDATED_TEXT = ["NIVEL_GOBIERNO", "SEC_EJEC", "SECTOR", "EJECUTORA_NOMBRE", "DEPARTAMENTO_EJECUTORA",
                     "FUENTE_FINANCIAMIENTO", "RUBRO", "GENERICA"]
CONSOLIDATED_AMOUNTS = ["MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO"]


def separator(header: Column) -> Column:
    return F.when(header.contains(";"), F.lit(";")).otherwise(F.lit(","))


def split_fields(text: Column, sep: Column) -> Column:
    """Split on the separator outside double quotes; strip enclosing quotes; '""' reads as '"'."""
    # A separator counts when an even number of quotes follows it to the end of the line.
    pattern = F.concat(F.lit("\\Q"), sep, F.lit('\\E(?=(?:[^"]*"[^"]*")*[^"]*$)'))
    raw = F.split(text, pattern, -1)

    def unquote(x):
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.regexp_replace(F.substring(x, 2, F.length(x) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(x)
    return F.transform(raw, unquote)


def header_names(header: Column, sep: Column) -> Column:
    """Header names: split, drop a leading byte-order mark, trim, fix the mis-decoded year name."""
    names = F.transform(split_fields(header, sep), lambda x: trim_ws(F.regexp_replace(x, "^\ufeff", "")))
    return F.transform(names, lambda x: F.when(x == MISDECODED_YEAR, F.lit(YEAR)).otherwise(x))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: archivo, separator, names, renamed_year (from its line 1)."""
    h = lines.where(F.col("linea") == 1).select("archivo", F.col("texto").alias("_h"))
    sep = separator(F.col("_h"))
    raw_names = F.transform(split_fields(F.col("_h"), sep), lambda x: trim_ws(F.regexp_replace(x, "^\ufeff", "")))
    return h.select("archivo", sep.alias("separator"), header_names(F.col("_h"), sep).alias("names"),
                    F.array_contains(raw_names, MISDECODED_YEAR).alias("renamed_year"))


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: separator, whether the year was renamed, required names present and missing, extras."""
    headers = file_headers(lines)
    data = lines.where((F.col("linea") > 1) & (F.col("texto") != "")).groupBy("archivo").agg(
        F.count(F.lit(1)).cast("long").alias("data_lines"))
    files = lines.select("archivo").distinct()
    req = F.array(*[F.lit(r) for r in REQUIRED])
    out = files.join(headers, "archivo", "left").join(data, "archivo", "left")
    return out.select(
        "archivo", "separator", "renamed_year", F.size("names").cast("int").alias("n_columns"),
        F.filter(req, lambda r: F.array_contains(F.col("names"), r)).alias("present"),
        F.filter(req, lambda r: ~F.array_contains(F.col("names"), r)).alias("missing"),
        F.filter("names", lambda x: ~F.array_contains(req, x)).alias("extra"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"))


def _field(name: str) -> Column:
    pos = F.array_position(F.col("names"), F.lit(name))
    v = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
    t = trim_ws(v)
    return F.when(t != "", t)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Consolidated typed ledger: one row per non-empty data line, values by header name."""
    headers = file_headers(lines).select("archivo", "separator", "names")
    data = lines.where((F.col("linea") > 1) & (F.col("texto") != ""))
    joined = join_small(data, headers, "archivo", "inner")
    fields = joined.withColumn("fields", split_fields(F.col("texto"), F.col("separator")))
    year, month = _field("ANO_DOC"), _field("MES_DOC")
    return fields.select(
        F.col("archivo").alias("ARCHIVO_ORIGEN"), F.col("linea").cast("long").alias("LINEA"),
        F.when(full_match(year, r"[+-]?\d+"), year.try_cast("int")).alias("ANO_DOC"),
        F.when(full_match(month, r"[+-]?\d+"), month.try_cast("int")).alias("MES_DOC"),
        *[_field(c).alias(c) for c in CONSOLIDATED_TEXT],
        *[F.when(full_match(_field(c), DECIMAL_PATTERN), _field(c).try_cast("double")).alias(c)
          for c in CONSOLIDATED_AMOUNTS])
