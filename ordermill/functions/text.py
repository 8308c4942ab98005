"""Normalization of codes and contact details."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    translate,
    trim,
)


def normalize_code(code: Column) -> Column:
    """Trim a status code and uppercase its ASCII letters."""
    return translate(trim(code), ascii_lowercase, ascii_uppercase)


def normalize_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if the result is empty."""
    return nullif(translate(trim(email), ascii_uppercase, ascii_lowercase), lit(""))


def normalize_phone(phone: Column) -> Column:
    """Extract a ten-digit phone number. Return null for other lengths and for placeholders like 0000000000."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return regexp_substr(digits, lit(r"^(?!(.)\1{9})[0-9]{10}$"))
