"""Patterns and word lists shared by the link and sender functions.

Patterns are Java regular expressions, passed to Spark with ``F.lit`` so
that SQL string escaping never touches the backslashes.
"""

# Body of a character class equal to Unicode white space as Python's str.isspace
# defines it (Java's \s is ASCII-only).
WS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# A link: http://, https:// or www. followed by anything up to white space,
# '<', '>', ',' or '"'.  Case-sensitive and unanchored.
URL = r'(?:https?://|www\.)[^' + WS + r'<>,"]+'

# The host of an http(s) URL: after the scheme and any userinfo, up to ':',
# '/', '?' or '#'; a bracketed IPv6 literal is taken whole.
HOST = r"^https?://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"

# The host named by a bare www. link: up to the first ':', '/', '?' or '#'.
SCHEMELESS_HOST = r"^(www\.[^:/?#]*)"

# Dotted-quad IPv4 address, each number 0-255 without leading zeros.
IPV4 = r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$"

# Link shortener names, tested as substrings of the URL text.
SHORTENERS = ["bit.ly", "goo.gl", "t.co", "amzn.to", "tinyurl.com", "youtu.be", "fkrt.it"]

# Suffix appended to shortener hosts in exported test data sets; a host-based
# shortener test accepts the plain name or the name followed by it.
SHORTENER_TEST_SUFFIX = ".test"

# MIME types whose bodies are searched for links.
TEXT_MIME_TYPES = ["text/plain", "text/html"]

# Local zone of the receive-time text in mail records.
RECORD_TIME_ZONE = "Asia/Kolkata"
RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Redirect chains longer than this many hops are left unresolved.
MAX_REDIRECT_HOPS = 30
