"""Helpers that build raw line tables from text, and plain-Python versions of the loads.

The plain-Python versions walk each file in order and apply the load rules directly;
the Spark jobs must produce the same rows."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq

MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre",
          "noviembre", "diciembre"]


def line_rows(name: str, text: str, encoding: str, crlf: bool = False, bom: bytes = b"") -> list[tuple]:
    """Split ``text`` into lines and encode each line the way the raw tables store it."""
    rows = []
    for i, line in enumerate(text.split("\n"), start=1):
        raw = (line + ("\r" if crlf else "")).encode(encoding)
        if i == 1:
            raw = bom + raw
        rows.append((name, i, bytearray(raw)))
    return rows


def line_frame(spark, rows):
    return spark.createDataFrame(rows, "archivo STRING, linea BIGINT, contenido BINARY")


def read_files(path: str) -> dict[str, list[bytes]]:
    t = pq.read_table(path).to_pylist()
    files: dict[str, dict[int, bytes]] = defaultdict(dict)
    for r in t:
        files[r["archivo"]][r["linea"]] = r["contenido"]
    return {k: [v[i] for i in sorted(v)] for k, v in sorted(files.items())}


def decode_file(lines: list[bytes]) -> list[str]:
    head = lines[0] if lines else b""
    if head[:2] == b"\xff\xfe":
        enc = "utf-16-le"
    elif head[:3] == b"\xef\xbb\xbf":
        enc = "utf-8"
    else:
        try:
            for x in lines:
                x.decode("utf-8")
            enc = "utf-8"
        except UnicodeDecodeError:
            enc = "latin-1"
    out = [x.decode(enc) for x in lines]
    if out and out[0].startswith("\ufeff"):
        out[0] = out[0][1:]
    return [x[:-1] if x.endswith("\r") else x for x in out]


def grouped(s):
    if s is None:
        return None
    t = s.replace(".", "")
    return float(t.replace(",", ".")) if re.fullmatch(r"[0-9]+(,[0-9]+)?", t) else None


def production_star_py(path: str):
    kept = []
    for name, raw in read_files(path).items():
        text = [x.decode("latin-1") for x in raw]
        text = [x[:-1] if x.endswith("\r") else x for x in text]
        prov = reg = None
        for i, line in enumerate(text, start=1):
            if i <= 3 or line == "":
                continue
            cells = line.split(";")
            cell = [(cells[j] if j < len(cells) and cells[j] != "" else None) for j in range(7)]
            if cell[1] is not None:
                prov = cell[1]
                if cell[0] is not None:
                    reg = cell[0]
            produccion = grouped(cell[5])
            if prov is not None and produccion is not None:
                kept.append((prov.strip(), reg.strip() if reg is not None else None, cell[2],
                             grouped(cell[3]), grouped(cell[4]), produccion, grouped(cell[6])))
    pk, ck = {}, {}
    for p, r, c, *_ in kept:
        pk.setdefault((p, r), f"PRV{len(pk) + 1:03d}")
        ck.setdefault(c, f"TC{len(ck) + 1:03d}")
    return [(i + 1, pk[(p, r)], p, r, ck[c], c, a, b, d, e) for i, (p, r, c, a, b, d, e) in enumerate(kept)]


def price_star_py(path: str):
    def norm(n):
        return n.strip().lower().replace(" ", "_").translate(str.maketrans("áéíóú", "aeiou"))

    lines = []
    for name, raw in read_files(path).items():
        text = [x.decode("utf-8", errors="replace") for x in raw]
        text = [x[1:] if x.startswith("\ufeff") else x for x in text]
        text = [x[:-1] if x.endswith("\r") else x for x in text]
        cols = [norm(c) for c in text[0].split(";")]
        for line in text[1:]:
            if line == "":
                continue
            cells = line.split(";")
            val = {}
            for c in ["anio", "mes", "semana", "cacao_grado_1", "cacao_grado_2", "cacao_grado_3"]:
                v = cells[cols.index(c)] if c in cols and cols.index(c) < len(cells) else None
                val[c] = None if v in (None, "") else v
            anio = 0 if val["anio"] is None else (int(val["anio"].strip()) if re.fullmatch(r"-?\d+", val["anio"].strip()) else None)
            sem = 0 if val["semana"] is None else (int(val["semana"].strip()) if re.fullmatch(r"-?\d+", val["semana"].strip()) else None)
            mes = "0" if val["mes"] is None else val["mes"]
            prices = []
            for g in (1, 2, 3):
                v = val[f"cacao_grado_{g}"]
                prices.append(0.0 if v is None else (float(v.strip()) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", v.strip()) else None))
            lines.append((anio, mes, sem, prices))
    periods = {}
    for a, m, *_ in lines:
        periods.setdefault((a, m), len(periods) + 1)
    out = []
    for i, (a, m, s, prices) in enumerate(lines):
        for g in (1, 2, 3):
            out.append((3 * i + g, periods[(a, m)], a, m, g, f"Cacao_Grado_{g}", s, prices[g - 1]))
    return out
