"""Scalar Column functions that clean and type listing text.

Every function returns a native Spark Column, so the whole cleaning step stays
inside whole-stage code generation; no row reaches Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: the Unicode White_Space set plus the
# four ASCII information separators U+001C..U+001F.
_WHITESPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Listing ids are the site's prefix followed by digits, with an optional hyphen.
LISTING_ID_PATTERN = "MLA-?[0-9]+"

# Banner texts that mean free shipping; anything else (but NULL) is paid.
FREE_SHIPPING_PHRASES = ("Envío gratis", "Llega gratis", "Llega gratis mañana")

FREE = "free"
PAID = "paid"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Removes Unicode whitespace from both ends; inner runs stay."""
    return F.regexp_replace(_col(c), f"^{_WHITESPACE}+|{_WHITESPACE}+$", "")


def clean_title(c: Column | str) -> Column:
    """Each CR and each LF becomes one space, then both ends are stripped."""
    return strip_whitespace(F.translate(_col(c), "\r\n", "  "))


def clean_condition(c: Column | str) -> Column:
    """Text before the first vertical bar, stripped at both ends."""
    return strip_whitespace(F.substring_index(_col(c), "|", 1))


def compact_text(c: Column | str) -> Column:
    """Text in lower case without any whitespace, to compare how things are spelled."""
    return F.lower(F.regexp_replace(_col(c), f"{_WHITESPACE}+", ""))


def words(c: Column | str) -> Column:
    """The parts of a text between whitespace, in lower case; NULL for NULL."""
    return F.filter(F.split(F.lower(_col(c)), f"{_WHITESPACE}+"), lambda w: w != "")


def query_parameter(url: Column | str, name: str) -> Column:
    """Value of the first query parameter with this name, as written; '' for one
    without a value, NULL if there is none. A query ends before any ``#``."""
    address = F.substring_index(_col(url), "#", 1)
    query = F.when(address.contains("?"), F.substring(address, F.length(F.substring_index(address, "?", 1)) + 2, 1 << 30))
    found = F.get(F.filter(F.split(query, "&"), lambda p: (p == name) | p.startswith(f"{name}=")), 0)
    return F.substring(found, len(name) + 2, 1 << 30)


def listing_id(url: Column | str, pattern: str = LISTING_ID_PATTERN) -> Column:
    """First match of the id pattern anywhere in the URL, hyphen kept; NULL if none."""
    return F.regexp_substr(_col(url), F.lit(pattern))


def without_hyphen(lid: Column | str) -> Column:
    """'MLA-123' as 'MLA123'; other ids unchanged."""
    return F.regexp_replace(_col(lid), r"^MLA-([0-9]+)\z", "MLA$1")


def without_cents(price: Column | str) -> Column:
    """Price text without outer spaces and without a decimal mark and one or two
    digits at its end; three digits are thousands and stay."""
    return F.regexp_replace(trim_spaces(price), r"[.,][0-9]{1,2}\z", "")


def fingerprint(title: Column | str, price: Column | str, lid: Column | str) -> Column:
    """Lower-case hex SHA-256 of ``title|price|id`` in UTF-8, NULL parts as ''."""
    parts = [F.coalesce(_col(x), F.lit("")) for x in (title, price, lid)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def first_match(values: Column | str) -> Column:
    """First element of a list of matches; NULL for a NULL or empty list."""
    return F.get(_col(values), 0)


def strip_brand(c: Column | str, brand: Column | str) -> Column:
    """Removes every case-sensitive literal occurrence of the row's brand.

    The brand is matched as plain text, never as a pattern, so scraped text
    cannot break the job. A NULL brand gives NULL.
    """
    return F.replace(_col(c), _col(brand), F.lit(""))


def strip_separators(price: Column | str) -> Column:
    """Deletes every comma and full stop, so a decimal mark is lost too."""
    return F.translate(_col(price), ".,", "")


def shipping_class(c: Column | str, free_phrases=FREE_SHIPPING_PHRASES, missing: str = FREE) -> Column:
    """Classes a shipping banner: exact free phrases are free, a missing banner
    is ``missing`` (free by default), everything else is paid."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(missing)).when(c.isin(list(free_phrases)), F.lit(FREE)).otherwise(F.lit(PAID))


def trim_spaces(c: Column | str) -> Column:
    """Trims U+0020 only; tabs, no-break and zero-width spaces stay."""
    return F.trim(_col(c))


# A decimal integer and nothing else: Spark's own cast would also accept
# surrounding tabs or newlines.
_INTEGER = r"^[+-]?[0-9]+\z"


def to_int_lenient(c: Column | str) -> Column:
    """Decimal integer text to a 32-bit int; NULL for junk or overflow."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch-seconds text to a timestamp; NULL when not an integer."""
    c = _col(c)
    return F.timestamp_seconds(F.when(c.rlike(_INTEGER), c.try_cast("bigint")))


def snapshot_name(ts: Column | str) -> Column:
    """Formats a timestamp as the ``yyyy-MM-dd_HH-mm-ss`` folder stamp, in UTC
    whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")  # has no zone, so no summer time either
    utc = epoch + F.make_dt_interval(secs=F.unix_seconds(_col(ts)))
    return F.translate(utc.cast("string"), " :", "_-")


_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})_([0-9]{2})-([0-9]{2})-([0-9]{2})\z"


def snapshot_time(name: Column | str) -> Column:
    """Parses a ``yyyy-MM-dd_HH-mm-ss`` stamp as UTC; NULL unless the whole text
    is a valid date and time."""
    name = _col(name)
    parts = [F.regexp_extract(name, _STAMP, i).try_cast("int") for i in range(1, 7)]
    ok = name.rlike(_STAMP) & (parts[5] < 60)
    return F.when(ok, F.try_make_timestamp(*parts[:5], parts[5].cast("decimal(16,6)"), F.lit("UTC")))
