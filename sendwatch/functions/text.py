"""Text rules for tax codes and seller names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# A Vietnamese tax code: exactly 10 ASCII digits, optionally '-' and a 3-digit branch number.
VALID_TAX_CODE = r"^[0-9]{10}(-[0-9]{3})?\z"

_WHITESPACE = re.compile(r"\s+")


def is_valid_tax_code(code: Column) -> Column:
    return code.rlike(VALID_TAX_CODE)


def tax_code_problem(code: Column) -> Column:
    """Null for a valid code, else 'null', 'padded' (valid once edge spaces go) or 'format'."""
    return (
        F.when(code.isNull(), F.lit("null"))
        .when(code.rlike(VALID_TAX_CODE), F.lit(None).cast("string"))
        .when(F.trim(code).rlike(VALID_TAX_CODE), F.lit("padded"))
        .otherwise(F.lit("format"))
    )


def normalize_name_text(name: str | None) -> str | None:
    """NFC form, upper case by Unicode rules, whitespace runs collapsed to one space, trimmed."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name).upper()
    return _WHITESPACE.sub(" ", text).strip(" ")


@F.pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Vectorised ``normalize_name_text`` (Spark has no Unicode normal-form function).

    Callers apply it to distinct names only, after grouping, so it runs once per spelling rather
    than once per invoice.
    """
    return names.map(normalize_name_text, na_action="ignore")


# Vietnamese legal-form and branch designations (accent-folded, upper case), removed as whole
# phrases before comparing the core of business names.
LEGAL_FORM_PHRASES = (
    "CONG TY",
    "TNHH",
    "CO PHAN",
    "MOT THANH VIEN",
    "CHI NHANH",
    "DOANH NGHIEP TU NHAN",
    "HOP TAC XA",
    "CUA HANG",
    "VAN PHONG DAI DIEN",
)
_LEGAL_FORM = re.compile(r"\b(?:" + "|".join(re.escape(p) for p in LEGAL_FORM_PHRASES) + r")\b")
_NON_WORD = re.compile(r"[^0-9A-Z ]+")


def fold_accents(text: str) -> str:
    """Upper-case ASCII letters and digits only: accents dropped, Đ read as D."""
    decomposed = unicodedata.normalize("NFD", text.upper().replace("Đ", "D").replace("đ", "D"))
    bare = "".join(c for c in decomposed if not unicodedata.combining(c))
    return _WHITESPACE.sub(" ", _NON_WORD.sub(" ", bare)).strip()


def name_core_text(name: str | None) -> str | None:
    """The accent-folded name without its legal-form words; null if nothing is left."""
    if name is None:
        return None
    return " ".join(_LEGAL_FORM.sub(" ", fold_accents(name)).split()) or None


@F.pandas_udf(StringType())
def name_core(names: pd.Series) -> pd.Series:
    """Vectorised ``name_core_text``; applied to distinct names only."""
    return names.map(name_core_text, na_action="ignore")


# Words from which a core is compared in any order.
REARRANGED_WORDS = 4


def name_keys_text(name: str | None) -> list[str]:
    """Blocking keys of a business name: its normal form, its accent-folded form, and its core
    (folded, legal-form words removed). Names sharing a key are treated as likely the same business.

    The words of a long core are sorted, since long names are often rearranged. A short one keeps its
    order: AN BINH and BINH AN are two names."""
    if name is None:
        return []
    keys = ["norm:" + (normalize_name_text(name) or "")]
    folded = fold_accents(name)
    keys.append("fold:" + folded)
    words = (name_core_text(name) or "").split()
    keys.append("core:" + " ".join(sorted(words) if len(words) >= REARRANGED_WORDS else words))
    return [k for k in keys if not k.endswith(":")]


@F.pandas_udf(ArrayType(StringType()))
def name_keys(names: pd.Series) -> pd.Series:
    """Vectorised ``name_keys_text``; applied to distinct names only."""
    return names.map(lambda n: name_keys_text(n) if isinstance(n, str) else [])
