"""Sender parsing: split a From header into name, address, user and domain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws


def parse_sender(value: Column, normalize: bool = False) -> Column:
    """Struct of ``name, email_address, username, domain_name`` from a From value.

    Default (the published record format): with '<' the name is the text before
    it, untouched, and the address is the text after it with every '>' removed
    and white space trimmed.  Without '<' the trimmed header is the name and the
    other three fields are ''.  The address is split at '@'; case is kept.

    ``normalize=True`` trims the name and removes one pair of enclosing double
    quotes, accepts a bare address (a header without '<' that contains '@'),
    and lower-cases the domain.
    """
    has_lt = value.contains("<")
    before = F.substring_index(value, "<", 1)
    after = F.substring_index(value, "<", -1)
    bracket_addr = strip_ws(F.replace(after, F.lit(">"), F.lit("")))
    trimmed = strip_ws(value)
    if normalize:
        n = strip_ws(before)
        quoted = n.startswith('"') & n.endswith('"') & (F.length(n) >= 2)
        name = F.when(has_lt, F.when(quoted, n.substr(F.lit(2), F.length(n) - 2)).otherwise(n)).otherwise(trimmed)
        addr = F.when(has_lt, bracket_addr).when(trimmed.contains("@"), trimmed).otherwise(F.lit(""))
    else:
        name = F.when(has_lt, before).otherwise(trimmed)
        addr = F.when(has_lt, bracket_addr).otherwise(F.lit(""))
    has_at = addr.contains("@")
    user = F.when(has_at, F.substring_index(addr, "@", 1)).otherwise(F.lit(""))
    dom = F.when(has_at, addr.substr(F.instr(addr, "@") + 1, F.length(addr))).otherwise(F.lit(""))
    if normalize:
        dom = F.lower(dom)
    return F.struct(
        name.alias("name"), addr.alias("email_address"), user.alias("username"), dom.alias("domain_name")
    )


def is_bad_from(value: Column) -> Column:
    """A From value the record format cannot split: two or more '<', or two or
    more '@' after the '<'."""
    n_lt = F.size(F.split(value, "<", -1)) - 1
    after = F.substring_index(value, "<", -1)
    n_at = F.size(F.split(after, "@", -1)) - 1
    return (n_lt >= 2) | (value.contains("<") & (n_at >= 2))
