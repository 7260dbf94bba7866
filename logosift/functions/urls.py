"""URL Column helpers: authority, file extension and stored filenames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme (RFC 3986 characters) and an optional '//authority'.
_SCHEME_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?"
# Extension: from the last dot of a segment that has a non-dot character before it.
_EXTENSION = r"^\.*[^.].*(\.[^.]*)$"

DEFAULT_EXTENSION = ".png"


def authority(url: Column) -> Column:
    """Text between '://' and the next '/', '?' or '#'."""
    return F.regexp_extract(url, r"://([^/?#]*)", 1)


def url_path(url: Column) -> Column:
    """The path: what follows scheme and authority, cut at '?' and '#'."""
    rest = F.regexp_replace(url, _SCHEME_AUTHORITY, "")
    return F.regexp_extract(rest, r"^([^?#]*)", 1)


def url_extension(url: Column) -> Column:
    """Lower-cased extension of the URL path's last segment, '.png' by default.

    The last segment is cut at ';'.  Leading dots of a segment do not start an
    extension, and a final '.' gives '.'.
    """
    segment = F.substring_index(F.substring_index(url_path(url), "/", -1), ";", 1)
    ext = F.regexp_extract(segment, _EXTENSION, 1)
    return F.when(ext == "", F.lit(DEFAULT_EXTENSION)).otherwise(F.lower(ext))


def asset_filename(domain: Column, ext: Column) -> Column:
    """Stored file name: the domain with '.' replaced by '_', then the extension."""
    return F.concat(F.translate(domain, ".", "_"), ext)


def domain_from_filename(filename: Column) -> Column:
    """Inverse of :func:`asset_filename` for domains without '_'."""
    from logosift.functions.text import py_strip

    return py_strip(F.translate(F.substring_index(filename, ".", 1), "_", "."))


URL_VARIANT_PREFIXES = ("https://www.", "https://", "http://", "http://www.")
"""Prefixes probed for each domain, in probing order (variant rank 0 to 3)."""
