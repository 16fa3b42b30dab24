"""Message-level operators: inbox filter, headers, body parts, quarantine.

Everything here is a narrow, per-row column transform over the raw export, so
it runs inside the scan's stage with no shuffle.  ``message_facts`` gathers the
small per-message values the later (shuffling) steps need, so the large
payload never crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import TEXT_MIME_TYPES
from ..functions.senders import is_bad_from
from ..functions.text import base64url_is_valid, decode_base64url
from ..functions.times import epoch_millis, is_valid_epoch_text, local_time_text
from ..functions.urls import extract_urls
from ..schemas import part_levels

MESSAGE_KEYS = ["source_mail", "id"]

REASONS = ["no_from", "bad_from", "bad_date", "bad_base64"]


def filter_inbox(messages: DataFrame) -> DataFrame:
    """Keep rows whose labels contain ``INBOX`` (exact case; NULL labels never match)."""
    return messages.where(F.coalesce(F.array_contains("labelIds", "INBOX"), F.lit(False)))


def from_values(payload: Column) -> Column:
    """Values of the headers named exactly ``From``, in header order."""
    return F.transform(
        F.filter(F.coalesce(payload["headers"], F.array()), lambda h: h["name"] == "From"), lambda h: h["value"]
    )


def _text_part(p: Column) -> Column:
    return F.struct(p["mimeType"].alias("mime"), p["body"]["data"].alias("data"))


def _nested_parts(parts: Column, levels: int) -> Column:
    """Depth-first list of (mime, data) for ``parts`` and their descendants, ``levels`` in all."""
    if levels <= 1:
        return F.coalesce(F.transform(parts, _text_part), F.array())

    def one(p: Column) -> Column:
        return F.concat(F.array(_text_part(p)), _nested_parts(p["parts"], levels - 1))

    return F.coalesce(F.flatten(F.transform(parts, one)), F.array())


def body_part_data(payload: Column, levels: int = 1) -> Column:
    """Encoded data of the body parts that are read for links, in document order.

    Only ``text/plain`` and ``text/html`` parts with data are read.  By default
    only top-level parts are seen; ``levels`` says how far to descend.
    When ``parts`` is NULL the message is single-part and its top-level body is
    read with no MIME check; an empty ``parts`` list means an empty body.
    """
    parts = payload["parts"]
    if levels > 1:
        listed = _nested_parts(parts, levels)
    else:
        # Only two fields of the top-level parts are referenced, so the scan
        # reads neither attachments' metadata nor the nested levels.
        mimes = payload["parts"]["mimeType"]
        datas = payload["parts"]["body"]["data"]
        parts = mimes
        listed = F.coalesce(
            F.transform(mimes, lambda m, i: F.struct(m.alias("mime"), F.element_at(datas, i + 1).alias("data"))),
            F.array(),
        )
    chosen = F.filter(listed, lambda p: p["mime"].isin(TEXT_MIME_TYPES) & p["data"].isNotNull())
    return F.when(parts.isNull(), F.array(F.coalesce(payload["body"]["data"], F.lit("")))).otherwise(
        F.transform(chosen, lambda p: p["data"])
    )


def decode_body(part_data: Column) -> Column:
    """Decode each part and join them with a newline."""
    return F.array_join(F.transform(part_data, lambda d: F.coalesce(decode_base64url(d), F.lit(""))), "\n")


def reject_reason(froms: Column, internal_date: Column, part_data: Column) -> Column:
    """First reason a message cannot become records, or NULL when it can."""
    return (
        F.when(F.size(froms) == 0, F.lit("no_from"))
        .when(F.exists(froms, is_bad_from), F.lit("bad_from"))
        .when(~is_valid_epoch_text(internal_date), F.lit("bad_date"))
        .when(~F.forall(part_data, base64url_is_valid), F.lit("bad_base64"))
    )


def message_facts(messages: DataFrame, nested: bool = False, keep_body: bool = False) -> DataFrame:
    """Per-row extraction: sender headers, receive time, links and reject reason.

    Output columns: source_mail, id, threadId, from_values, internal_ms,
    received, raw_urls, reason (and body with ``keep_body``).  Rows stay in the
    scan's partitions.  The quarantine test always reads the top-level parts,
    as the published records do; ``nested`` only widens where links are found.
    """
    top = body_part_data(F.col("payload"))
    read = body_part_data(F.col("payload"), part_levels(messages.schema)) if nested else top
    froms = from_values(F.col("payload"))
    body = decode_body(read)
    cols = [
        F.col("source_mail"),
        F.col("id"),
        F.col("threadId"),
        froms.alias("from_values"),
        epoch_millis(F.col("internalDate")).alias("internal_ms"),
        local_time_text(epoch_millis(F.col("internalDate"))).alias("received"),
        extract_urls(body).alias("raw_urls"),
        reject_reason(froms, F.col("internalDate"), top).alias("reason"),
    ]
    if keep_body:
        cols.append(body.alias("body"))
    return messages.select(*cols)


def dedup_messages(facts: DataFrame) -> DataFrame:
    """One row per (source_mail, id), choosing among repeated exports deterministically.

    A usable copy (no ``reason``) goes before a rejected one, whichever other
    columns are carried, so every job takes a message for good or for rejected alike.
    Hash-partitions on the message key; repeated copies of a message meet in one
    task.  The key is (mailbox, message id), so no group holds more than the
    copies of a single message even when one mailbox holds much of the data.
    """
    others = sorted((c for c in facts.columns if c not in MESSAGE_KEYS), key=lambda c: c != "reason")
    picked = facts.groupBy(*MESSAGE_KEYS).agg(F.min(F.struct(*others)).alias("_m"))
    return picked.select(*MESSAGE_KEYS, *[F.col("_m")[c].alias(c) for c in others])


def split_rejected(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good messages, rejected messages with their reason)."""
    good = facts.where(F.col("reason").isNull()).drop("reason")
    rejected = facts.where(F.col("reason").isNotNull()).select("source_mail", "id", "reason")
    return good, rejected


def count_inbox(messages: DataFrame) -> DataFrame:
    """Exact number of distinct inbox messages per mailbox."""
    inbox = filter_inbox(messages).select("source_mail", "id")
    return inbox.groupBy("source_mail").agg(F.count_distinct("id").alias("msg_count"))
