"""Text rules: trimming, code decoding, key conformance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and NBSP stay."""
    return F.trim(c)


def key_norm(c: Column) -> Column:
    """Comparison form of a text key: upper case, trailing spaces removed.

    The source systems compare keys case-insensitively and ignore trailing
    spaces; Spark compares bytes, so joins on text keys use this form.
    """
    return F.upper(F.rtrim(c))


def code_norm(c: Column) -> Column:
    """Comparison form of a code: spaces trimmed on both sides, upper case."""
    return F.upper(F.trim(c))


def decode(c: Column, mapping: Mapping[str, str | Sequence[str]], default: str) -> Column:
    """Decode a short code into its standard spelling.

    ``mapping`` maps each standard value to the code (or codes) that give it,
    matched after trimming spaces and upper-casing; anything else, NULL
    included, gives ``default``.  The first matching entry wins.
    """
    norm = code_norm(c)
    out = None
    for standard, codes in mapping.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        cond = norm.isin(*codes) if len(codes) > 1 else norm == codes[0]
        out = F.when(cond, F.lit(standard)) if out is None else out.when(cond, F.lit(standard))
    return out.otherwise(F.lit(default))


# Standard values of the coded columns, as the warehouse spells them.
MARITAL_STATUS = {"MARRIED": "M", "SINGLE": "S"}
CRM_GENDER = {"FEMALE": "F", "MALE": "M"}
PRODUCT_LINE = {"Mountain": "M", "Road": "R", "Other Sales": "S", "Touring": "T"}
ERP_GENDER = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
COUNTRY_ALIASES = {"Germany": ("DE",), "United States": ("US", "USA")}


def marital_status(c: Column) -> Column:
    return decode(c, MARITAL_STATUS, "UNKNOWN")


def crm_gender(c: Column) -> Column:
    return decode(c, CRM_GENDER, "UNKNOWN")


def product_line(c: Column) -> Column:
    return decode(c, PRODUCT_LINE, "Unknown")


def erp_gender(c: Column) -> Column:
    return decode(c, ERP_GENDER, "n/a")


def country(c: Column) -> Column:
    """Standardize a country: known codes become names, blanks 'n/a'.

    Other values pass through trimmed, with their case kept.
    """
    t = F.trim(c)
    up = F.upper(t)
    out = None
    for name, codes in COUNTRY_ALIASES.items():
        cond = up.isin(*codes)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.when(c.isNull() | (t == ""), F.lit("n/a")).otherwise(t)


def strip_prefix(c: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case ignored); other values unchanged."""
    return F.when(F.upper(c).startswith(prefix.upper()),
                  F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def remove_chars(c: Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def merged_gender(crm: Column, erp: Column) -> Column:
    """CRM gender wins when known; else the ERP value; else 'n/a'."""
    return (F.when(crm == "FEMALE", F.lit("Female"))
            .when(crm == "MALE", F.lit("Male"))
            .otherwise(F.coalesce(erp, F.lit("n/a"))))
