"""Plain-Python statements of what the jobs return, used as brute-force oracles.

Each function reads the stored tables with pyarrow and computes the expected
result row by row, independently of the Spark plans under test.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

INT32 = (-(2**31), 2**31 - 1)
FLAT = ("aglomeracao_id", "aglomeracao_nome", "municipio_id", "municipio_nome", "uf_id", "uf_sigla",
        "uf_nome", "regiao_id", "regiao_sigla", "regiao_nome")
WIDTHS = {"aglomeracao_id": 10, "aglomeracao_nome": 200, "municipio_nome": 200, "uf_sigla": 2,
          "uf_nome": 100, "regiao_sigla": 5, "regiao_nome": 100}
INT_COLS = ("municipio_id", "uf_id", "regiao_id")
ISO_UTC = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]00:?00)$")
TERM = re.compile(r"[^\W_]+")


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def utc_naive(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def flat_from_doc(doc: dict) -> list[tuple]:
    out = []
    for m in doc.get("municipios") or []:
        m = m or {}
        uf = m.get("UF") or {}
        rg = uf.get("regiao") or {}
        out.append((doc.get("id"), doc.get("nome"), m.get("id"), m.get("nome"), uf.get("id"),
                    uf.get("sigla"), uf.get("nome"), rg.get("id"), rg.get("sigla"), rg.get("nome")))
    return out


def flat_rows(data_dir: str) -> list[tuple]:
    out = []
    for doc in rows(data_dir, "agglomeration_docs"):
        out.extend(flat_from_doc(doc))
    return out


# ----------------------------------------------------------------------------- JSON typing

def is_int(v, lo=None, hi=None) -> bool:
    if isinstance(v, bool) or not isinstance(v, int):
        return False
    return (lo is None or v >= lo) and (hi is None or v <= hi)


def bad_int32(v) -> bool:
    return v is not None and not is_int(v, *INT32)


def body_elements(body):
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError):
        return None, "unparseable"
    if not isinstance(parsed, list):
        return None, "not_array"
    return parsed, None


def doc_has_bad_int(doc) -> bool:
    if not isinstance(doc, dict):
        return False
    ms = doc.get("municipios")
    if not isinstance(ms, list):
        return False
    for m in ms:
        if not isinstance(m, dict):
            continue
        uf = m.get("UF")
        rg = uf.get("regiao") if isinstance(uf, dict) else None
        values = [m.get("id"), uf.get("id") if isinstance(uf, dict) else None,
                  rg.get("id") if isinstance(rg, dict) else None]
        if any(bad_int32(v) for v in values):
            return True
    return False


def valid_elements(body):
    elements, reason = body_elements(body)
    if elements is None:
        return None
    if any(doc_has_bad_int(d) for d in elements):
        return None
    return elements


def bind_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def bind_doc(d: dict) -> dict:
    def obj(x):
        return x if isinstance(x, dict) else None

    ms = d.get("municipios")
    out_ms = None
    if isinstance(ms, list):
        out_ms = []
        for m in ms:
            m = obj(m)
            if m is None:
                out_ms.append(None)
                continue
            uf = obj(m.get("UF"))
            rg = obj(uf.get("regiao")) if uf else None
            out_ms.append({
                "id": m.get("id"), "nome": bind_text(m.get("nome")),
                "UF": None if uf is None else {
                    "id": uf.get("id"), "sigla": bind_text(uf.get("sigla")), "nome": bind_text(uf.get("nome")),
                    "regiao": None if rg is None else {
                        "id": rg.get("id"), "sigla": bind_text(rg.get("sigla")), "nome": bind_text(rg.get("nome"))},
                },
            })
    return {"id": bind_text(d.get("id")), "nome": bind_text(d.get("nome")), "municipios": out_ms}


def decoded_documents(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "api_responses"):
        if r["http_status"] != 200:
            continue
        elements = valid_elements(r["body"])
        if elements is None:
            continue
        for i, d in enumerate(elements):
            if isinstance(d, dict):
                b = bind_doc(d)
                n = None if b["municipios"] is None else len(b["municipios"])
                members = None if b["municipios"] is None else [
                    None if m is None else (
                        m["id"], m["nome"],
                        None if m["UF"] is None else (
                            m["UF"]["id"], m["UF"]["sigla"], m["UF"]["nome"],
                            None if m["UF"]["regiao"] is None else (
                                m["UF"]["regiao"]["id"], m["UF"]["regiao"]["sigla"], m["UF"]["regiao"]["nome"]),
                        ),
                    )
                    for m in b["municipios"]
                ]
                out.append((r["response_id"], i, b["id"], b["nome"], n, members))
    return out


def fetch_flatten(data_dir: str) -> list[tuple]:
    latest = {}
    for r in rows(data_dir, "api_responses"):
        if r["http_status"] != 200:
            continue
        key = (r["fetched_at"], r["response_id"])
        if r["request_url"] not in latest or key > latest[r["request_url"]][0]:
            latest[r["request_url"]] = (key, r)
    out = []
    for _, r in latest.values():
        elements = valid_elements(r["body"])
        if elements is None:
            continue
        for d in elements:
            if isinstance(d, dict):
                out.extend((r["response_id"],) + t for t in flat_from_doc(bind_doc(d)))
    return out


def stage_row_counts(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "api_responses"):
        documents = flat = None
        valid = False
        if r["http_status"] == 200:
            elements, _ = body_elements(r["body"])
            if elements is not None:
                objs = [d for d in elements if isinstance(d, dict)]
                documents = len(objs)
                flat = sum(len(d["municipios"]) if isinstance(d.get("municipios"), list) else 0 for d in objs)
                valid = not any(doc_has_bad_int(d) for d in elements)
        out.append((r["response_id"], r["http_status"], documents, flat, valid))
    return out


# ----------------------------------------------------------------------------- NDJSON

def is_blank(line) -> bool:
    return line is None or line.strip() == ""


def conform_line(line: str):
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    for c in FLAT:
        v = obj.get(c)
        if v is None:
            continue
        if c in INT_COLS:
            if not is_int(v, *INT32):
                return "type", None
        elif not isinstance(v, str):
            return "type", None
    for c, w in WIDTHS.items():
        v = obj.get(c)
        if v is not None and len(v) > w:
            return "width", None
    return None, tuple(obj.get(c) for c in FLAT)


def conformed_batches(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "load_batches"):
        if is_blank(r["line"]):
            continue
        reason, values = conform_line(r["line"])
        out.append((r["batch_id"], r["line_no"], r["target"], reason is None, reason)
                   + (values if values else (None,) * 10))
    return out


# ----------------------------------------------------------------------------- CSV

def parse_int(text):
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        raise ValueError(text)
    return int(t)


def parse_csv_line(line: str):
    fields = next(csv.reader([line], delimiter=";", quotechar='"'))
    if len(fields) != 5:
        return "fields", None
    fields = [f if f != "" else None for f in fields]
    try:
        mid = None if fields[0] is None else parse_int(fields[0])
        ano = None if fields[2] is None else parse_int(fields[2])
        pop = None if fields[3] is None else parse_int(fields[3])
        area = None
        if fields[4] is not None:
            t = fields[4].strip()
            if not re.fullmatch(r"[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)", t):
                raise ValueError(t)
            area = float(t.replace(",", "."))
    except ValueError:
        return "number", None
    if ano is not None and not INT32[0] <= ano <= INT32[1]:
        return "number", None
    if (pop is not None and pop < 0) or (area is not None and area < 0):
        return "range", None
    return None, (mid, fields[1], ano, pop, area)


def csv_stats(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "municipality_stats_csv"):
        if r["line_no"] == 1 or is_blank(r["line"]):
            continue
        reason, values = parse_csv_line(r["line"])
        out.append((r["file_name"], r["line_no"], reason is None, reason) + (values or (None,) * 5))
    return out


def facts(data_dir: str) -> dict:
    best = {}
    for row in csv_stats(data_dir):
        if not row[2]:
            continue
        mid, _, ano, pop, area = row[4:]
        key = (mid, ano)
        rank = ((pop is not None, pop or 0), (area is not None, area or 0.0))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, pop, area)
    return {k: (v[1], v[2]) for k, v in best.items()}


def municipality_states(data_dir: str) -> dict:
    counts = defaultdict(Counter)
    for f in flat_rows(data_dir):
        if f[2] is not None and f[4] is not None:
            counts[f[2]][f[4]] += 1
    return {m: min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for m, c in counts.items()}


# ----------------------------------------------------------------------------- topic

def decode_record(r: dict):
    if r["record_value"] is None:
        return "tombstone", None
    if r["schema_id"] not in (1, 2):
        return "unknown_schema", None
    try:
        v = json.loads(r["record_value"])
    except ValueError:
        return "malformed", None
    if not isinstance(v, dict):
        return "malformed", None
    if any(v.get(k) is None for k in ("op", "event_time", "aglomeracao_id", "municipio_id")):
        return "missing_field", None
    et = v["event_time"]
    ts = None
    if isinstance(et, str) and ISO_UTC.match(et):
        text = et[:-1] if et.endswith("Z") else et[:-6] if et[-6] in "+-" else et[:-5]
        frac = ""
        if "." in text:
            text, frac = text.split(".")
        base = dt.datetime.fromisoformat(text)
        ts = base + dt.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)
    if (not isinstance(v["op"], str) or v["op"] not in ("upsert", "delete") or ts is None
            or not isinstance(v["aglomeracao_id"], str) or not is_int(v["municipio_id"], *INT32)):
        return "type", None

    def text(k):
        x = v.get(k)
        return x if isinstance(x, str) else None

    uf = v.get("uf_id")
    schema2 = r["schema_id"] == 2
    pop = v.get("populacao") if schema2 and is_int(v.get("populacao")) else None
    area = v.get("area_km2")
    area = float(area) if schema2 and isinstance(area, (int, float)) and not isinstance(area, bool) else None
    return None, {
        "kafka_partition": r["kafka_partition"], "kafka_offset": r["kafka_offset"],
        "record_key": r["record_key"], "schema_id": r["schema_id"], "op": v["op"], "event_time": ts,
        "aglomeracao_id": v["aglomeracao_id"], "aglomeracao_nome": text("aglomeracao_nome"),
        "municipio_id": v["municipio_id"], "municipio_nome": text("municipio_nome"),
        "uf_id": uf if is_int(uf, *INT32) else None, "uf_sigla": text("uf_sigla"),
        "populacao": pop, "area_km2": area, "broker_ts": utc_naive(r["broker_ts"]),
    }


def distinct_records(data_dir: str) -> list[dict]:
    seen = {}
    for r in rows(data_dir, "topic_records"):
        seen.setdefault((r["kafka_partition"], r["kafka_offset"]), r)
    return list(seen.values())


def decoded_records(data_dir: str) -> list[dict]:
    out = []
    for r in distinct_records(data_dir):
        reason, rec = decode_record(r)
        if reason is None:
            out.append(rec)
    return out


# ----------------------------------------------------------------------------- logs

def log_records(data_dir: str) -> list[dict]:
    seen = {}
    for r in rows(data_dir, "app_log_lines"):
        seen.setdefault((r["log_file"], r["line_no"]), r)
    out = []
    for r in seen.values():
        try:
            v = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(v, dict) or not isinstance(v.get("timestamp"), str) or not ISO_UTC.match(v["timestamp"]):
            continue
        t = v["timestamp"].rstrip("Z")
        main, _, frac = t.partition(".")
        ts = dt.datetime.fromisoformat(main) + dt.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)
        level = v.get("level")
        out.append({
            "log_file": r["log_file"], "line_no": r["line_no"], "ts": ts,
            "level": None if level is None else str(level).strip().lower(),
            "event": bind_text(v.get("event")), "logger": bind_text(v.get("logger")),
            "filename": bind_text(v.get("filename")),
            "lineno": v.get("lineno") if is_int(v.get("lineno"), *INT32) else None,
        })
    return out


# ----------------------------------------------------------------------------- text

def nfc(s: str) -> str:
    return unicodedata.normalize("NFC", s)


def name_terms(s: str) -> list[str]:
    return TERM.findall(s)
