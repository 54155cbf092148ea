"""Seller name matching: made-up spellings, and agreement with a union-find over the same keys."""

from __future__ import annotations

import os

import duckdb

from sendwatch.functions.text import fold_accents, name_keys_text
from sendwatch.plans import matching
from tests import archive_brute_force as ref
from tests.test_graphs import UnionFind


def test_name_keys_link_spelling_variants():
    # Made-up business names in several spellings.
    a = name_keys_text("CÔNG TY TNHH THƯƠNG MẠI HẢI AN")
    b = name_keys_text("Công ty  TNHH Thuong Mai Hai An ")
    c = name_keys_text("CONG TY CO PHAN HAI AN THUONG MAI")
    d = name_keys_text("CÔNG TY TNHH XÂY DỰNG BÌNH MINH")
    assert set(a) & set(b)
    assert set(a) & set(c)
    assert not set(a) & set(d)
    assert fold_accents("Đức  Phú, An!") == "DUC PHU AN"
    assert name_keys_text(None) == []


def test_misspelt_names_are_linked(spark):
    # Made-up business names, some misspelt on purpose.
    rows = [
        ("1", "CÔNG TY TNHH THƯƠNG MẠI HẢI AN"), ("2", "CÔNG TY TNHH THƯONG MẠII HẢI AN"),
        ("3", "CÔNG TY TNHH XÂY DỰNG BÌNH MINH"), ("4", "CÔNG TY TNHH DÂY DỰNG BÌNH MINH"),
        ("5", "CỬA HÀNG VINAFOOD"), ("6", "CÔNG TY VINAFOOD"),
        ("7", "KHO VẬN PHƯƠNG NAM 1"), ("8", "KHO VẬN PHƯƠNG NAM 2"),
        ("9", "AN SƠN"), ("10", "AU SƠN"),
    ]
    found = matching.match_names(spark.createDataFrame(rows, "code STRING, name STRING")).collect()
    assert {r.seller_tax_code: r.match_group for r in found} == {"1": "1", "2": "1", "3": "3", "4": "3", "5": "5", "6": "5"}


def test_short_names_keep_their_word_order(spark):
    # Made-up business names.
    rows = [
        ("1", "CÔNG TY TNHH AN BÌNH", 1),
        ("2", "CÔNG TY CỔ PHẦN BÌNH AN", 1),
        ("3", "CÔNG TY TNHH BÌNH AN", 2),
        ("3", "Công ty TNHH Binh An", 1),
        ("3", "CONG TY TNHH BINH AN", 4),
    ]
    found = matching.match_names(spark.createDataFrame(rows, "code STRING, name STRING, n LONG")).collect()
    assert {r.seller_tax_code: (r.match_group, r.name) for r in found} == {
        "2": ("2", "CÔNG TY CỔ PHẦN BÌNH AN"),
        "3": ("2", "CONG TY TNHH BINH AN"),
    }


def test_groups_match_union_find(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pairs = set(
        duckdb.sql(
            f"SELECT DISTINCT seller_tax_code, seller_legal_name FROM '{d}/invoices.parquet' "
            "WHERE seller_tax_code IS NOT NULL AND seller_legal_name IS NOT NULL"
        ).fetchall()
    )
    for e in ref.entries(d):
        if e[5] is not None and e[6] is not None:
            pairs.add((e[5], e[6]))
    uf = UnionFind()
    for code, name in pairs:
        uf.find(("c", code))
        for key in name_keys_text(name):
            uf.union(("c", code), ("k", key))
    by_root = {}
    for code in {c for c, _ in pairs}:
        by_root.setdefault(uf.find(("c", code)), []).append(code)
    want = {c: (min(m), len(m)) for m in by_root.values() if len(m) >= 2 for c in m}
    got = {r.seller_tax_code: (r.match_group, r.group_size) for r in matching.seller_name_matching(spark, d).collect()}
    assert got == want
