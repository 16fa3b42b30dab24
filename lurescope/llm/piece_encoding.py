"""Exact encoding with the merge-type models of the sentencepiece library.

Merging the best-ranked neighbours again and again gives one particular split
of a text into pieces.  A split is that one exactly if each two neighbouring
pieces stay apart when their joint text is merged afresh.  So a text can be
encoded from the left: take the longest piece that fits its neighbour, shorter
ones if it doesn't, and step back where none does, marking the position as a
dead end so that no position is tried twice.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from functools import cache

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from .texts import over_documents

SPACE = "▁"
_KEPT_WORDS, _KEPT_LENGTH, _KEPT_PAIRS = 150_000, 40, 300_000
_CODES = 1 << 21  # more than there are ids and code points
_NEVER = float("-inf")


class PieceEncoder:
    """Encodes and decodes with one model file; texts are normalised by the identity rule."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [
            i
            for i in range(self.model.get_piece_size())
            if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))
        ]
        self.names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = {self.names[i]: i for i in plain}
        self.scores = {p: self.model.get_score(i) for p, i in self.pieces.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = self.model.bos_id(), self.model.eos_id()
        probe = "a  ﬁ b\n"
        if self.model.normalize(probe).lstrip(SPACE) != probe.replace(" ", SPACE) or any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.pieces):
            raise ValueError("only models without text normalisation, whose pieces don't cross words or lines, are supported")
        # Pieces that merging never builds can't be part of any encoding.
        self.automaton = ahocorasick.Automaton()
        self.lengths = [0] * len(self.names)
        for piece, i in self.pieces.items():
            if len(piece) == 1 or SPACE * 2 not in piece and self._merged(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
                self.lengths[i] = len(piece)
        self.automaton.make_automaton()
        # For each piece the next shorter one that begins alike, or None.
        self.shorter: list[int | None] = [None] * len(self.names)
        for piece, i in self.pieces.items():
            begins = (self.pieces.get(piece[:n]) for n in range(len(piece) - 1, 0, -1))
            self.shorter[i] = next((j for j in begins if j is not None and self.lengths[j]), None)
        self._apart: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces that are left when the best-ranked neighbours, leftmost first, merge until none can."""
        parts: list[str | None] = list(text)
        if len(parts) <= 32:  # too few to keep in order
            while True:
                ranked = [self.scores.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                best = max(ranked, default=_NEVER)
                if best == _NEVER:
                    return parts
                i = ranked.index(best)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.scores:
                    heapq.heappush(heap, (-self.scores[joined], left, joined))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, left, joined = heapq.heappop(heap)
            if parts[left] is None or after[left] == len(parts) or parts[left] + parts[after[left]] != joined:
                continue
            right = after[left]
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two pieces afresh gives the same two; characters without a piece never merge."""
        if len(self._apart) > _KEPT_PAIRS:
            self._apart.clear()
        found = left < 0 or right < 0
        if not found:
            pair = [self.names[left], self.names[right]]
            found = self._merged("".join(pair)) == pair
        self._apart[left * _CODES + right] = found
        return found

    def _split(self, text: str) -> list[int]:
        """The encoding of a text by backtracking, as ids; ``-1 - code point`` stands for a character without a piece."""
        longest: list[int | None] = [None] * len(text)
        for last, (piece, length) in self.automaton.iter(text):
            longest[last - length + 1] = piece  # matches come by their ends, so the longest is last
        if None in longest:
            longest = [-1 - ord(c) if i is None else i for i, c in zip(longest, text)]
        lengths, shorter, apart = self.lengths, self.shorter, self._apart
        failed = bytearray(len(text) + 1)
        chosen: list[int] = []
        start, left, piece = 0, None, longest[0]
        while True:
            end = start + (lengths[piece] if piece >= 0 else 1)
            fits = not failed[end]
            if fits and left is not None:
                fits = apart.get(left * _CODES + piece)
                if fits is None:
                    fits = self._stay_apart(left, piece)
            if fits:
                chosen.append(piece)
                if end == len(text):
                    return chosen
                start, left, piece = end, piece, longest[end]
                continue
            piece = shorter[piece] if piece >= 0 else None
            while piece is None:
                failed[start] = 1
                last = chosen.pop()
                start -= lengths[last] if last >= 0 else 1
                left = chosen[-1] if chosen else None
                piece = shorter[last] if last >= 0 else None

    def _ids(self, text: str) -> bytes:
        """Ids, as little-endian 32-bit numbers, of a word with the spaces before it."""
        # Pieces of several spaces share one rank, which only merging itself can settle.
        if SPACE * 2 in text:
            ids = [self.pieces.get(p, -1 - ord(p[0])) for p in self._merged(text)]
        else:
            ids = self._split(text)
        if min(ids) < 0:
            ids = [b for i in ids for b in ([i] if i >= 0 else [self.bytes[c] for c in chr(-1 - i).encode()])]
        return array("I", ids).tobytes()

    def _word(self, part: str) -> bytes:
        """Ids of a word that may have become known since it was looked up."""
        ids = self._known.get(part)
        if ids is None:
            ids = self._ids(part)
            if len(part) <= _KEPT_LENGTH:
                if len(self._known) > _KEPT_WORDS:
                    self._known.clear()
                self._known[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """All ids with the begin and end ids, as little-endian 32-bit numbers; null counts as empty."""
        found = [np.array([self.begin], "<u4").tobytes()]
        if text:
            parts = re.findall(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", SPACE + text.replace(" ", SPACE))
            found += map(self._known.get, parts)
            if None in found:
                found[1:] = [self._word(part) if ids is None else ids for part, ids in zip(parts, found[1:])]
        found.append(np.array([self.end], "<u4").tobytes())
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@cache
def encoder(model_file: str) -> PieceEncoder:
    """One encoder per worker process, kept from task to task with the words it has seen."""
    return PieceEncoder(model_file)


def encode_documents(documents: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, token_ids`` of whole texts, begin and end ids included; a null text counts as empty.

    Copies that follow each other are encoded once.
    """

    def rows(documents):
        own, last, ids = encoder(model_file), None, None
        for value, key in documents:
            if ids is None or value != last:
                last, ids = value, np.frombuffer(own.encode(value), "<i4")
            yield key, ids

    return over_documents(documents, [text, doc_id], f"`{doc_id}` {dict(documents.dtypes)[doc_id]}, token_ids array<int>", rows)


def encoding_digests(documents: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count, and SHA-256 of the ids and of the text decoded from them, to compare encodings by."""

    def rows(documents):
        own = encoder(model_file)
        for value, key in documents:
            ids = own.encode(value)
            decoded = own.decode(ids).encode("utf-8", "replace")
            yield key, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    schema = f"`{doc_id}` {dict(documents.dtypes)[doc_id]}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return over_documents(documents, [text, doc_id], schema, rows)
