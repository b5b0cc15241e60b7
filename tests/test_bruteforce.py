"""Landing and parsing jobs against plain-Python versions of their definitions."""

import csv
import math
import re

import pandas as pd
import pytest

from tambo.plans import landing
from tambo.streaming.landing import landing_status

REQUIRED = ["ANO_DOC", "MES_DOC", "NIVEL_GOBIERNO", "SEC_EJEC", "FUENTE_FINANCIAMIENTO", "RUBRO",
            "MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO"]
TEXT = ["NIVEL_GOBIERNO", "SEC_EJEC", "SECTOR", "EJECUTORA_NOMBRE", "DEPARTAMENTO_EJECUTORA",
        "FUENTE_FINANCIAMIENTO", "RUBRO", "GENERICA"]


def _names(header):
    sep = ";" if ";" in header else ","
    names = [n.lstrip("\ufeff").strip() for n in next(csv.reader([header], delimiter=sep))]
    return sep, names


def _clean(x):
    if x is None:
        return None
    x = x.strip()
    return x or None


def expected_consolidated(lines: pd.DataFrame):
    out = []
    for archivo, g in lines.groupby("archivo"):
        g = g.sort_values("linea")
        head = g[g.linea == 1]
        if head.empty:
            continue
        sep, names = _names(head.texto.iloc[0])
        names = ["ANO_DOC" if n == "AÃ‘O_DOC" else n for n in names]
        for _, r in g[(g.linea > 1) & (g.texto != "")].iterrows():
            fields = next(csv.reader([r.texto], delimiter=sep))
            row = {n: _clean(fields[i]) if i < len(fields) else None for i, n in enumerate(names)}

            def integer(v):
                return int(v) if v is not None and re.fullmatch(r"[+-]?\d+", v) else None

            def amount(v):
                return float(v) if v is not None and re.fullmatch(r"[+-]?\d+(\.\d+)?", v) else None
            out.append((archivo, int(r.linea), integer(row.get("ANO_DOC")), integer(row.get("MES_DOC")),
                        *[row.get(c) for c in TEXT],
                        *[amount(row.get(c)) for c in ["MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO"]]))
    return sorted(out, key=repr)


def norm(rows):
    return sorted([tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows], key=repr)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_consolidated_ledger_matches_csv_module(spark, request, folder):
    base = request.getfixturevalue(folder)
    lines = pd.read_parquet(f"{base}/ledger_lines.parquet")
    got = norm(tuple(r) for r in landing.consolidate_ledger_files(spark, base).collect())
    assert got == expected_consolidated(lines)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_header_check_matches_csv_module(spark, request, folder):
    base = request.getfixturevalue(folder)
    lines = pd.read_parquet(f"{base}/ledger_lines.parquet")
    got = {r.archivo: r for r in landing.ledger_header_check(spark, base).collect()}
    for archivo, g in lines.groupby("archivo"):
        sep, raw = _names(g[g.linea == 1].texto.iloc[0])
        names = ["ANO_DOC" if n == "AÃ‘O_DOC" else n for n in raw]
        r = got[archivo]
        assert (r.separator, r.renamed_year, r.n_columns) == (sep, "AÃ‘O_DOC" in raw, len(names))
        assert r.present == [n for n in REQUIRED if n in names]
        assert r.missing == [n for n in REQUIRED if n not in names]
        assert r.extra == [n for n in names if n not in REQUIRED]
        assert r.data_lines == int(((g.linea > 1) & (g.texto != "")).sum())


def latest_ok(log: pd.DataFrame):
    ok = log[log.estado == "ok"].sort_values(["fecha_descarga", "checksum_sha256"])
    return ok.groupby(["snapshot_id", "nombre_recurso"]).tail(1).set_index(["snapshot_id", "nombre_recurso"])


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_diff_resume_and_summary_match_pandas(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = pd.read_parquet(f"{base}/snapshot_files.parquet")
    cat = pd.read_parquet(f"{base}/resource_catalog.parquet")
    ids = sorted(log.snapshot_id.unique())
    a, b = ids[0], ids[len(ids) // 2]
    ok = latest_ok(log)
    ca = {k[1]: v.checksum_sha256 for k, v in ok.iterrows() if k[0] == a}
    cb = {k[1]: v.checksum_sha256 for k, v in ok.iterrows() if k[0] == b}
    exp = {}
    for n in set(ca) | set(cb):
        st = "added" if n not in ca else "removed" if n not in cb else "changed" if ca[n] != cb[n] else "unchanged"
        exp[n] = (st, ca.get(n), cb.get(n))
    got = {r.nombre_recurso: (r.status, r.old_checksum, r.new_checksum)
           for r in landing.snapshot_diff(spark, base, a, b).collect()}
    assert got == exp

    s = ids[-1]
    run = log[log.snapshot_id == s]
    earlier = latest_ok(log[log.snapshot_id < s]).reset_index().sort_values(["fecha_descarga", "checksum_sha256"])
    last = earlier.groupby("nombre_recurso").tail(1).set_index("nombre_recurso").checksum_sha256.to_dict()
    exp = {}
    for _, c in cat.iterrows():
        mine = run[run.nombre_recurso == c.nombre_recurso]
        if (mine.estado == "ok").any():
            continue
        exp[c.nombre_recurso] = ("failed" if len(mine) else "not_attempted", last.get(c.nombre_recurso))
    got = {r.nombre_recurso: (r.reason, r.last_ok_checksum) for r in landing.ingest_resume_list(spark, base, s).collect()}
    assert got == exp

    summary = {(r.snapshot_id, r.fuente): r for r in landing.ingest_summary(spark, base).collect()}
    for sid in ids[:5]:
        for fuente, files in cat.groupby("fuente"):
            r = summary[(sid, fuente)]
            oks = {n for n in files.nombre_recurso if ((log.snapshot_id == sid) & (log.nombre_recurso == n)
                                                      & (log.estado == "ok")).any()}
            assert (r.total, r.ok, r.failed) == (len(files), len(oks), len(files) - len(oks))
            assert [f.nombre_recurso for f in r.files] == sorted(files.nombre_recurso)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_landing_status_matches_pandas(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = pd.read_parquet(f"{base}/snapshot_files.parquet").drop_duplicates()
    got = {r.nombre_recurso: (r.attempts, r.ok, r.last_checksum)
           for r in landing_status(spark.read.parquet(f"{base}/snapshot_files.parquet")).collect()}
    for n, g in log.groupby("nombre_recurso"):
        oks = g[g.estado == "ok"].sort_values(["fecha_descarga", "checksum_sha256"])
        last = oks.checksum_sha256.iloc[-1] if len(oks) else None
        assert got[n] == (len(g), len(oks), last)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_approximate_quantiles_within_rank_bound(spark, request, folder):
    from tambo.plans import revenue_profile
    base = request.getfixturevalue(folder)
    df = pd.read_parquet(f"{base}/revenue_ledger.parquet")
    df = df[(df.NIVEL_GOBIERNO == "M") & df.ANO_DOC.notna()]
    num = re.compile(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?")
    df = df.assign(v=[float(x.strip()) if x is not None and num.fullmatch(x.strip()) else None
                      for x in df.MONTO_RECAUDADO])
    for r in revenue_profile.revenue_quantiles_approx(spark, base).collect():
        vals = sorted(v for v in df[df.ANO_DOC == r.year].v if v is not None and not math.isnan(v))
        assert r.n == len(vals)
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)]:
            if not vals:
                assert q is None
                continue
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and any(abs(k - p * len(vals)) <= 0.01 * len(vals) + 1 for k in ranks)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_approximate_distinct_entities_within_bound(spark, request, folder):
    from tambo.plans import revenue_profile
    base = request.getfixturevalue(folder)
    df = pd.read_parquet(f"{base}/revenue_ledger.parquet")
    df = df[df.ANO_DOC.notna()]
    for r in revenue_profile.revenue_distinct_entities_approx(spark, base).collect():
        g = df[(df.ANO_DOC == r.year) & ((df.NIVEL_GOBIERNO == r.NIVEL_GOBIERNO) if r.NIVEL_GOBIERNO is not None
                                         else df.NIVEL_GOBIERNO.isna())]
        exact = len({x.strip() for x in g.SEC_EJEC if x is not None and x.strip()})
        assert r.rows == len(g)
        assert r.entities == exact if exact < 20 else abs(r.entities - exact) <= 0.1 * exact


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_manifest_matches_pandas(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = pd.read_parquet(f"{base}/snapshot_files.parquet").drop_duplicates()
    cat = pd.read_parquet(f"{base}/resource_catalog.parquet")
    sid = sorted(log.snapshot_id.unique())[1]
    got = {r.nombre_recurso: r for r in landing.file_manifest(spark, base, sid).collect()}
    run = log[log.snapshot_id == sid]
    for c in cat.itertuples():
        rows = run[run.nombre_recurso == c.nombre_recurso]
        ok = rows[rows.estado == "ok"].sort_values(["fecha_descarga", "checksum_sha256"])
        err = rows[rows.estado != "ok"].sort_values(["fecha_descarga", "mensaje"], ascending=[False, True])
        g = got[c.nombre_recurso]
        if len(ok):
            best = ok.iloc[-1]
            assert (g.estado, g.checksum_sha256, g.mensaje) == ("ok", best.checksum_sha256, best.mensaje)
        elif len(err):
            best = err.iloc[0]
            assert (g.estado, g.checksum_sha256, g.tamanio_bytes, g.mensaje) == ("error", None, None, best.mensaje)
        else:
            assert (g.estado, g.mensaje, g.codigo_http, g.archivo_bronze) == ("error", "missing", None, None)
