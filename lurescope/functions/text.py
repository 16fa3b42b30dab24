"""Text helpers: Unicode trimming and URL-safe base64 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .patterns import WS

_TRIM = "^[" + WS + "]+|[" + WS + "]+$"


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space from both ends (Spark's trim only drops spaces)."""
    return F.regexp_replace(col, F.lit(_TRIM), F.lit(""))


def base64url_is_valid(data: Column) -> Column:
    """True when ``data`` decodes as URL-safe base64, padding optional.

    After trailing '=' are removed only the URL-safe alphabet may remain, and
    the length may not be 1 modulo 4.  NULL data counts as valid (nothing to read).
    """
    core = F.regexp_replace(data, F.lit(r"=+\z"), F.lit(""))
    return data.isNull() | (core.rlike(r"^[A-Za-z0-9_-]*\z") & (F.length(core) % 4 != 1))


def decode_base64url(data: Column) -> Column:
    """Decode URL-safe base64 (with or without padding) to text.

    Invalid UTF-8 sequences become U+FFFD; undecodable input gives NULL.
    """
    core = F.regexp_replace(data, F.lit(r"=+\z"), F.lit(""))
    std = F.translate(core, "-_", "+/")
    pad_len = (F.lit(4) - F.length(std) % 4) % 4
    std = F.concat(std, F.repeat(F.lit("="), pad_len))
    return F.make_valid_utf8(F.try_to_binary(std, F.lit("base64")).cast("string"))
