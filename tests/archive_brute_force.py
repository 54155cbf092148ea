"""A plain-Python reading of a report archive, used as the brute-force check in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb

NAME = re.compile(r"^[0-9]{8}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.json$")


def load_files(data_dir):
    return duckdb.sql(f"SELECT path, body FROM '{data_dir}/report_files.parquet'").fetchall()


def run_time(base):
    if not NAME.match(base):
        return None
    try:
        return dt.datetime.strptime(base[:17], "%Y%m%d_%H-%M-%S")
    except ValueError:
        return None


def parse(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
        return None
    return value


def classify(data_dir):
    """path -> (base, run_ts, entries or None, problem)"""
    out = {}
    for path, body in load_files(data_dir):
        base = path.rsplit("/", 1)[-1]
        ts = run_time(base)
        entries = parse(body) if ts else None
        if ts is None:
            problem = "stray_name"
        elif entries is None:
            problem = "corrupt"
        elif not entries:
            problem = "empty"
        else:
            problem = None
        out[path] = (base, ts, entries, problem, body)
    return out


def entries(data_dir):
    rows = []
    for path, (base, ts, items, problem, _) in classify(data_dir).items():
        if items is None:
            continue
        for i, e in enumerate(items):
            rows.append((path, base, ts.date(), ts, i, e.get("TaxCode"), e.get("SellerLegalName"), e.get("SendingInvoice")))
    return rows


def label(code, name):
    return f"{'None' if code is None else code} - {'None' if name is None else name}"
