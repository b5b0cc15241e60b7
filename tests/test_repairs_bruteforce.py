"""Row-level repair jobs against pandas versions of their definitions."""

import datetime as dt
import math
import re

import numpy as np
import pandas as pd
import pytest

from tambo.plans import repairs

NUM = re.compile(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?")


def num(x):
    if x is None:
        return None
    t = x.strip()
    return float(t) if NUM.fullmatch(t) else None


def code(x, w):
    if x is None:
        return None
    t = x.strip()
    t = t[:-2] if t.endswith(".0") else t
    return t.zfill(w)


def ledger(base):
    df = pd.read_parquet(f"{base}/revenue_ledger.parquet")
    df = df[df.NIVEL_GOBIERNO == "M"].copy()
    for a in ["MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO"]:
        df[a] = [num(x) for x in df[a]]
    return df


def same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_group_median_imputation(spark, request, folder):
    base = request.getfixturevalue(folder)
    df = ledger(base)
    keyed = df.dropna(subset=["RUBRO", "ANO_DOC"])
    med = {c: keyed.groupby(["RUBRO", "ANO_DOC"])[c].median() for c in ["MONTO_PIA", "MONTO_PIM"]}
    got = repairs.revenue_impute_group_median(spark, base).collect()
    assert len(got) == len(df)
    for r in got:
        for c, flag in [("MONTO_PIA", "pia_imputed"), ("MONTO_PIM", "pim_imputed")]:
            if r[flag]:
                m = med[c].get((r.RUBRO, r.ANO_DOC), np.nan) if r.RUBRO is not None and r.ANO_DOC is not None else np.nan
                assert same(r[c], 0.0 if pd.isna(m) else float(m))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_negative_repair(spark, request, folder):
    base = request.getfixturevalue(folder)
    df = ledger(base)
    keyed = df.dropna(subset=["RUBRO", "SEC_EJEC"])
    med = keyed[keyed.MONTO_RECAUDADO >= 0].groupby(["RUBRO", "SEC_EJEC"]).MONTO_RECAUDADO.median()
    raw = {(r.ARCHIVO_ORIGEN, r.LINEA): nn(r.MONTO_RECAUDADO) for r in df.itertuples()}
    for r in repairs.revenue_repair_negatives(spark, base).collect():
        before = raw[(r.ARCHIVO_ORIGEN, r.LINEA)]
        if before is not None and before < 0:
            m = med.get((r.RUBRO, r.SEC_EJEC), np.nan) if r.RUBRO is not None and r.SEC_EJEC is not None else np.nan
            assert r.repaired and same(r.MONTO_RECAUDADO, 0.0 if pd.isna(m) else float(m))
        else:
            assert not r.repaired and same(r.MONTO_RECAUDADO, before)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_question_median_imputation(spark, request, folder):
    base = request.getfixturevalue(folder)
    sv = pd.read_parquet(f"{base}/tax_survey.parquet")
    med = {c: sv.groupby("PREGUNTA_ID")[c].median() for c in ["RESPUESTA_DECIMAL", "RESPUESTA_ENTERO"]}
    got = repairs.survey_impute_question_median(spark, base).collect()
    exp = []
    for r in sv.itertuples():
        row = [r.RESPUESTA_ID, r.PREGUNTA_ID]
        for c in ["RESPUESTA_DECIMAL", "RESPUESTA_ENTERO"]:
            v = nn(getattr(r, c))
            if v is None:
                m = med[c].get(r.PREGUNTA_ID, np.nan)
                v = 0.0 if pd.isna(m) else float(m)
            row.append(round(v, 9))
        row.append("SIN RESPUESTA" if r.RESPUESTA_TEXTO is None else r.RESPUESTA_TEXTO)
        exp.append(tuple(row))
    got = [(r[0], r[1], round(r[2], 9), round(r[3], 9), r[4]) for r in got]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_key_repair_and_mode_imputation(spark, request, folder):
    base = request.getfixturevalue(folder)
    reg = pd.read_parquet(f"{base}/muni_registry.parquet")
    exp = []
    for r in reg.itertuples():
        parts = None if None in (r.ccdd, r.ccpp, r.ccdi) else code(r.ccdd, 2) + code(r.ccpp, 2) + code(r.ccdi, 2)
        c = code(r.ubigeo, 6)
        bad = c is None or not re.fullmatch(r"\d{6}", c) or c != parts
        use = bad and parts is not None
        exp.append((r.idmunici, r.ubigeo, parts if use else c, use))
    got = [(r.idmunici, r.ubigeo_raw, r.ubigeo_fixed, r.repaired) for r in repairs.registry_repair_key(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)

    modes = {}
    for c in ["departamento", "provincia", "distrito"]:
        counts = reg[c].dropna().value_counts()
        top = counts.max()
        modes[c] = min(v for v, k in counts.items() if k == top)
    exp = []
    for r in reg.itertuples():
        vals = [getattr(r, c) if getattr(r, c) is not None else modes[c] for c in modes]
        exp.append((r.idmunici, r.ubigeo, *[v.strip().upper() for v in vals],
                    sum(getattr(r, c) is None for c in modes)))
    got = [tuple(r) for r in repairs.registry_impute_mode(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def day_first(x):
    if x is None:
        return None
    t = x.strip()
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?", t)
    if not m:
        return None
    d, mo, y = int(m[1]), int(m[2]), int(m[3])
    h, mi, s = (int(m[4]), int(m[5]), int(m[6])) if m[4] else (0, 0, 0)
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def iso_then_day_first(x):
    if x is None:
        return None
    t = x.strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
        try:
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return day_first(t)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_dates_and_domains(spark, request, folder):
    base = request.getfixturevalue(folder)
    sv = pd.read_parquet(f"{base}/tax_survey.parquet")
    exp = [(r.RESPUESTA_ID, iso_then_day_first(r.USUARIO_CREACION_FECHA), iso_then_day_first(r.USUARIO_FECHA_ENVIO),
            day_first(r.RESPUESTA_FECHA), day_first(r.FECHA_RESOL_ALCAL_ADJUNTO)) for r in sv.itertuples()]
    got = [tuple(r) for r in repairs.survey_parse_dates(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)

    def fix(v, allowed, rep):
        t = None if v is None else v.strip().upper()
        return t if t in allowed else rep
    exp = []
    for r in sv.itertuples():
        e, c = fix(r.ESTADO, {"A", "I"}, "I"), fix(r.CLASIFICACION, {"A", "B"}, "A")
        exp.append((r.RESPUESTA_ID, e, c, e != r.ESTADO, c != r.CLASIFICACION))
    got = [tuple(r) for r in repairs.survey_repair_domain(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_outlier_flags_and_zscores(spark, request, folder):
    base = request.getfixturevalue(folder)
    df = ledger(base)
    fence = {}
    for c in ["MONTO_PIM", "MONTO_RECAUDADO"]:
        v = df[c].dropna().to_numpy()
        q1, q3 = np.quantile(v, 0.25), np.quantile(v, 0.75)
        fence[c] = q3 + 6 * (q3 - q1)
    for r in repairs.revenue_outliers_iqr_flag(spark, base).collect():
        for c in fence:
            v = r[c]
            exp = 1 if v is not None and v > fence[c] else 0
            assert r[f"OUTLIER_{c}"] == exp or abs(v - fence[c]) < 1e-6
    stats = df.dropna(subset=["RUBRO"]).groupby("RUBRO").MONTO_RECAUDADO.agg(["mean", "std"])
    for r in repairs.revenue_outliers_zscore(spark, base).collect():
        if r.RUBRO is None or r.MONTO_RECAUDADO is None or r.RUBRO not in stats.index:
            assert r.z is None
            continue
        m, s = stats.loc[r.RUBRO]
        if pd.isna(s) or s == 0:
            assert r.z is None
        else:
            assert math.isclose(r.z, (r.MONTO_RECAUDADO - m) / s, rel_tol=1e-6, abs_tol=1e-9)
            assert r.is_outlier == (abs(r.z) > 3)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_table_summary_matches_pandas(spark, request, folder):
    from tambo.plans import revenue_profile
    base = request.getfixturevalue(folder)
    df = pd.read_parquet(f"{base}/revenue_ledger.parquet")
    got = {r.column_name: r for r in revenue_profile.revenue_table_summary(spark, base).collect()}
    assert list(got) == list(df.columns)
    for c in df.columns:
        vals = [v for v in df[c].tolist() if v is not None and not (isinstance(v, float) and math.isnan(v))]
        r = got[c]
        assert (r.rows, r.non_null, r.distinct_values) == (len(df), len(vals), len(set(vals)))
        if vals:
            lo, hi = min(vals), max(vals)
            assert (r.min_value, r.max_value) == (str(int(lo)) if r.data_type != "string" else lo,
                                                  str(int(hi)) if r.data_type != "string" else hi)
