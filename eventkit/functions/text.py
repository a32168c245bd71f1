"""Text decoding and the changelog payload format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD.

    No trimming, case folding or Unicode normalisation. Null stays null.
    """
    return F.make_valid_utf8(_c(value).cast("string"))


def changelog_payload(key, value) -> Column:
    """The changelog line a store write publishes: ``key:value``, unescaped."""
    return F.concat(_c(key), F.lit(":"), _c(value))


def _pieces(payload) -> Column:
    # Split at every ':' after dropping the trailing empty pieces, as a
    # String.split(":") reader does.
    return F.split(F.regexp_replace(_c(payload), r":+\z", ""), ":")


def changelog_is_valid(payload) -> Column:
    """A payload parses when at least two pieces remain; null never parses."""
    return F.coalesce(F.size(_pieces(payload)) >= 2, F.lit(False))


def changelog_key(payload) -> Column:
    """First piece of a parsable payload, else null."""
    return F.when(changelog_is_valid(payload), F.get(_pieces(payload), 0))


def changelog_value(payload) -> Column:
    """Second piece of a parsable payload, else null; later pieces are lost."""
    return F.when(changelog_is_valid(payload), F.get(_pieces(payload), 1))


def round_trips(key, value) -> Column:
    """True when ``key:value`` parses back to the same key and value: the key has
    no ':' and the value is non-empty and has no ':'."""
    k, v = _c(key), _c(value)
    ok = ~k.contains(":") & ~v.contains(":") & (F.length(v) > 0)
    return F.coalesce(ok, F.lit(False))
