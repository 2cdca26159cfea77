"""Text cleansing and code decoding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of names, codes and countries: the
# Unicode whitespace set (space, tab, LF, VT, FF, CR, U+001C to U+001F,
# U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000). Spark's plain trim() removes only the space.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NOT_AVAILABLE = "n/a"

# Code tables: normalised code -> label. Anything else decodes to 'n/a'.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes expanded by the location cleanser; matching is case-sensitive.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_code(c) -> Column:
    """Stripped and upper-cased code, the form the code tables are keyed by."""
    return F.upper(strip(c))


def decode(c, mapping: dict[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Look a code up in ``mapping`` after normalising it; never NULL."""
    code = normalize_code(c)
    out = None
    for key, label in mapping.items():
        out = (F.when(code == key, F.lit(label)) if out is None
               else out.when(code == key, F.lit(label)))
    return out.otherwise(F.lit(default))


def decode_marital_status(c) -> Column:
    return decode(c, MARITAL_STATUS)


def decode_crm_gender(c) -> Column:
    """CRM gender: single-letter codes only; the words are not recognised."""
    return decode(c, CRM_GENDER)


def decode_erp_gender(c) -> Column:
    return decode(c, ERP_GENDER)


def decode_product_line(c) -> Column:
    return decode(c, PRODUCT_LINE)


def normalize_country(c) -> Column:
    """Expand country codes; blank or NULL gives 'n/a', others pass stripped."""
    s = strip(c)
    out = F.when(s.isNull() | (s == ""), F.lit(NOT_AVAILABLE))
    for key, label in COUNTRY.items():
        out = out.when(s == key, F.lit(label))
    return out.otherwise(s)


def strip_id_prefix(c, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` (case-sensitive, no trimming)."""
    col = _col(c)
    return F.when(
        col.startswith(prefix), F.substring(col, len(prefix) + 1, 2147483647)
    ).otherwise(col)


def strip_id_dashes(c) -> Column:
    """Remove every '-' and nothing else."""
    return F.translate(_col(c), "-", "")


def derive_category_id(c) -> Column:
    """First five characters with '-' as '_'; shorter keys are kept whole."""
    col = _col(c)
    return F.when(
        F.length(col) >= 5, F.translate(F.substring(col, 1, 5), "-", "_")
    ).otherwise(col)


def derive_product_number(c) -> Column:
    """Key from its seventh character; keys of six or fewer are kept whole."""
    col = _col(c)
    return F.when(F.length(col) > 6, F.substring(col, 7, 2147483647)).otherwise(col)


def default_blank(c, default: str = NOT_AVAILABLE) -> Column:
    """NULL or '' becomes ``default``; whitespace-only text is kept."""
    col = _col(c)
    return F.when(col.isNull() | (col == ""), F.lit(default)).otherwise(col)


def default_zero(c) -> Column:
    """NULL becomes 0; every other value, negatives included, is kept."""
    return F.coalesce(_col(c), F.lit(0))


def full_name(first, last) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def shorten(c, width: int = 30, suffix: str = "...") -> Column:
    """Text over ``width`` characters is cut to ``width`` plus ``suffix``."""
    col = _col(c)
    return F.when(
        F.length(col) > width, F.concat(F.substring(col, 1, width), F.lit(suffix))
    ).otherwise(col)
