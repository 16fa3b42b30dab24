"""lurescope: phishing-link analytics over exported mailbox messages, on Spark.

The package turns raw mailbox exports into mail records (sender, receive time,
links, link hosts and base domains), keeps a typed formatted table and a
flattened link table up to date from the records topic, and matches mail
against threat-feed indicators to raise alerts.  Every job is a composition of
built-in DataFrame and Structured Streaming operations.
"""

__all__ = ["schemas"]
