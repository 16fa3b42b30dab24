"""Copies of an export folder with one table cut into several files, for stream tests."""

import os
import tempfile

import pyarrow.parquet as pq

TABLES = ["messages", "landing", "redirects", "suffix_rules", "feed", "mailboxes"]


def split_export(folder: str, table: str, n: int, order_by: str | None = None) -> tuple[str, list]:
    """A new folder where ``table`` is a directory of ``n`` files; the other tables are linked.

    Returns the folder and the list of (file path, arrow table) pieces, so a
    test can add pieces one by one.  Only the first piece is written.
    """
    root = tempfile.mkdtemp(prefix="lurescope-split-", dir="/tmp")
    for t in TABLES:
        if t != table:
            os.symlink(os.path.join(folder, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    data = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    if order_by:
        data = data.sort_by(order_by)
    os.makedirs(os.path.join(root, f"{table}.parquet"))
    size = (data.num_rows + n - 1) // n
    pieces = [(os.path.join(root, f"{table}.parquet", f"part-{i:03d}.parquet"), data.slice(i * size, size)) for i in range(n)]
    return root, pieces


def write_pieces(pieces) -> None:
    for path, piece in pieces:
        pq.write_table(piece, path)
