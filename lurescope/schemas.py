"""Explicit schemas for every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

BODY = T.StructType(
    [
        T.StructField("attachmentId", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("data", T.StringType()),
    ]
)

HEADER = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])


def _part(levels: int) -> T.StructType:
    fields = [
        T.StructField("partId", T.StringType()),
        T.StructField("mimeType", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("body", BODY),
    ]
    if levels > 1:
        fields.append(T.StructField("parts", T.ArrayType(_part(levels - 1))))
    return T.StructType(fields)


def message_schema(part_levels: int) -> T.StructType:
    """An exported message whose parts lie up to ``part_levels`` deep; the innermost have no ``parts`` field."""
    payload = T.StructType(
        [
            T.StructField("mimeType", T.StringType()),
            T.StructField("headers", T.ArrayType(HEADER)),
            T.StructField("body", BODY),
            T.StructField("parts", T.ArrayType(_part(part_levels))),
        ]
    )
    return T.StructType(
        [
            T.StructField("source_mail", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("threadId", T.StringType()),
            T.StructField("labelIds", T.ArrayType(T.StringType())),
            T.StructField("internalDate", T.StringType()),
            T.StructField("sizeEstimate", T.LongType()),
            T.StructField("payload", payload),
        ]
    )


def part_levels(messages: T.StructType) -> int:
    """How deep the parts of messages with this schema lie."""
    found, inner = 0, messages["payload"].dataType
    while "parts" in inner.fieldNames():
        found, inner = found + 1, inner["parts"].dataType.elementType
    return found


MESSAGE = message_schema(4)

_S = T.StringType()
_L = T.ArrayType(T.StringType())

# A mail record as published on the topic.  ``email_recieved_on`` keeps the
# wire spelling used by the topic's consumers.
RECORD_FIELDS = [
    ("id", _S),
    ("name", _S),
    ("email_address", _S),
    ("username", _S),
    ("domain_name", _S),
    ("email_recieved_on", _S),
    ("urls", _S),
    ("url_domains", _S),
    ("base_domains", _S),
    ("source_mail", _S),
    ("list_urls", _L),
    ("list_url_domains", _L),
    ("list_base_domains", _L),
]
RECORD = T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS])
RECORD_COLUMNS = [n for n, _ in RECORD_FIELDS]

# Typed formatted table: the record with two columns renamed.
FORMATTED_RENAMES = {"email_recieved_on": "email_received_on", "base_domains": "base_domain"}
FORMATTED = T.StructType([T.StructField(FORMATTED_RENAMES.get(n, n), t) for n, t in RECORD_FIELDS])
FORMATTED_COLUMNS = [f.name for f in FORMATTED.fields]
FORMATTED_KEYS = ("source_mail", "id")

FLATTENED_COLUMNS = [
    "id",
    "name",
    "email_address",
    "username",
    "domain_name",
    "source_mail",
    "email_received_on",
    "urls",
    "url_domains",
    "base_domain",
]
FLATTENED = T.StructType([T.StructField(n, _S) for n in FLATTENED_COLUMNS])

LANDING = T.StructType(
    [
        T.StructField("record_content", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

REDIRECTS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SUFFIX_RULES = T.StructType([T.StructField("rule", T.StringType()), T.StructField("is_private", T.BooleanType())])

FEED = T.StructType(
    [
        T.StructField("attr_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("to_ids", T.BooleanType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("comment", T.StringType()),
    ]
)

MAILBOXES = T.StructType(
    [
        T.StructField("source_mail", T.StringType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("last_sync_at", T.TimestampType()),
    ]
)

INDICATORS = T.StructType([T.StructField("indicator", T.StringType())])

MATCHES = T.StructType(
    [
        T.StructField("source_mail", _S),
        T.StructField("id", _S),
        T.StructField("kind", _S),
        T.StructField("host", _S),
        T.StructField("indicator", _S),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("source_mail", _S),
        T.StructField("id", _S),
        T.StructField("indicators", _L),
        T.StructField("n_matches", T.LongType()),
    ]
)

REJECTED = T.StructType(
    [T.StructField("source_mail", _S), T.StructField("id", _S), T.StructField("reason", _S)]
)

TABLE_SCHEMAS = {
    "messages": MESSAGE,
    "recent_messages": MESSAGE,
    "landing": LANDING,
    "redirects": REDIRECTS,
    "suffix_rules": SUFFIX_RULES,
    "feed": FEED,
    "recent_feed": FEED,
    "mailboxes": MAILBOXES,
}
