"""An interpolated modified Kneser-Ney model over (context, next symbol) pairs, in sorted hash arrays.

Callers name contexts and symbols by 64-bit hashes.  Counting runs in three
steps, none of which holds the whole model in one place:

1. Every task sorts and adds up its own pairs (``pair_blocks``) and sends one
   compact block to each shard of the context hash space.
2. A shard adds up its blocks and writes sorted arrays: contexts with their
   follower statistics, and pairs with their counts.  It passes on in how many
   contexts each symbol was seen, by shard of the symbol.
3. Symbol shards add those up and write the continuation counts.

Arrays are ``.npy`` files in the shared checkpoint folder; scoring workers
memory-map them and touch only the pages they look up.  A task that is run
again writes new files, and only the files named in finished rows are read.
"""

from __future__ import annotations

import io
import uuid
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Scratch

# Symbols are kept by the upper 40 bits of their hash: the lower bits of a
# pair's key, below the number of the context within its shard.
SYMBOL_BITS = np.uint64(40)
SYMBOL_MASK = np.uint64((1 << 40) - 1)

BLOCK = "shard int, contexts binary, lengths binary, symbols binary, counts binary"
_SHARD = "file string, target int, symbols binary, counts binary, spectrum array<bigint>, total bigint, distinct bigint"


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _symbol_shard(symbols: np.ndarray, shards: int) -> np.ndarray:
    return _shard_of(symbols << np.uint64(24), shards)


def _pack_symbols(symbols: np.ndarray) -> bytes:
    return np.ascontiguousarray(symbols.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpack_symbols(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])


def pair_blocks(hashes: np.ndarray, contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray | None, shards: int):
    """Rows of ``BLOCK`` with the distinct pairs of one task.

    ``hashes`` gives the hash of each local number; ``contexts`` and
    ``symbols`` are local numbers, one pair each, seen ``counts`` times (once
    if None).
    """
    order = np.argsort(hashes)
    rank = np.empty(len(hashes), np.uint64)
    rank[order] = np.arange(len(hashes), dtype=np.uint64)
    hashes = hashes[order]
    pairs = rank[contexts] << np.uint64(32) | rank[symbols]
    if counts is None:
        pairs.sort()
        starts = _starts(pairs)
        counts = np.diff(np.append(starts, len(pairs)))
    else:
        order = np.argsort(pairs)
        pairs = pairs[order]
        starts = _starts(pairs)
        counts = np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]
    pairs = pairs[starts]
    context = hashes[pairs >> np.uint64(32)]
    symbol = hashes[pairs & np.uint64(0xFFFFFFFF)] >> np.uint64(24)
    ends = np.searchsorted(_shard_of(context, shards), np.arange(1, shards + 1, dtype=np.uint64))
    begin = 0
    for shard, end in enumerate(ends):
        if end > begin:
            own = context[begin:end]
            first = _starts(own)
            lengths = np.diff(np.append(first, end - begin))
            yield (
                shard,
                own[first].tobytes(),
                lengths.astype(np.uint32).tobytes(),
                _pack_symbols(symbol[begin:end]),
                counts[begin:end].astype(np.uint64).tobytes(),
            )
            begin = end


def _file_system(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def _write_arrays(folder: str, **arrays: np.ndarray) -> str:
    store, path = _file_system(folder)
    name = uuid.uuid4().hex
    store.create_dir(path, recursive=True)
    for part, array in arrays.items():
        with store.open_output_stream(f"{path}/{name}.{part}.npy") as out:
            np.save(out, array)
    return name


def _open_array(folder: str, name: str, part: str) -> np.ndarray:
    """Memory-mapped where the folder is mounted; read into memory from a store that is not."""
    from pyarrow import fs

    store, path = _file_system(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.asarray(np.load(f"{path}/{name}.{part}.npy", mmap_mode="r"))
    with store.open_input_file(f"{path}/{name}.{part}.npy") as data:
        return np.load(io.BytesIO(data.read()))


def _spectrum(counts: np.ndarray) -> list[int]:
    """How many values are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _merge_contexts(folder: str, shards: int):
    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        contexts = np.concatenate([np.frombuffer(b, np.uint64) for b in blocks["contexts"]])
        lengths = np.concatenate([np.frombuffer(b, np.uint32) for b in blocks["lengths"]])
        symbols = np.concatenate([_unpack_symbols(b) for b in blocks["symbols"]])
        counts = np.concatenate([np.frombuffer(b, np.uint64) for b in blocks["counts"]])
        contexts, number = np.unique(contexts, return_inverse=True)
        if len(contexts) > 1 << 24:
            raise ValueError("a shard has over 16 million contexts: raise the number of shards")
        pairs = np.repeat(number.astype(np.uint64) << SYMBOL_BITS, lengths) | symbols
        order = np.argsort(pairs)
        pairs = pairs[order]
        starts = _starts(pairs)
        pairs, counts = pairs[starts], np.add.reduceat(counts[order], starts)
        first = _starts(pairs >> SYMBOL_BITS)
        stats = np.stack([np.add.reduceat(x.astype(np.uint64), first) for x in (counts, counts == 1, counts == 2, counts > 2)], axis=1)
        small = counts.astype(np.uint32) if counts.max() < 2**32 else counts
        name = _write_arrays(folder, contexts=contexts, stats=stats, pairs=pairs, counts=small)
        rows = [(name, None, None, None, _spectrum(counts), int(counts.sum()), len(contexts))]
        seen, times = np.unique(pairs & SYMBOL_MASK, return_counts=True)
        ends = np.searchsorted(_symbol_shard(seen, shards), np.arange(1, shards + 1, dtype=np.uint64))
        begin = 0
        for target, end in enumerate(ends):
            if end > begin:
                rows.append((None, target, _pack_symbols(seen[begin:end]), times[begin:end].astype(np.uint64).tobytes(), None, None, None))
                begin = end
        return pd.DataFrame(rows, columns=[c.split()[0] for c in _SHARD.split(", ")]).astype({"target": "Int32", "total": "Int64", "distinct": "Int64"})

    return merge


def _merge_symbols(folder: str):
    def merge(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        symbols = np.concatenate([_unpack_symbols(b) for b in blocks["symbols"]])
        counts = np.concatenate([np.frombuffer(b, np.uint64) for b in blocks["counts"]])
        order = np.argsort(symbols)
        symbols = symbols[order]
        starts = _starts(symbols)
        counts = np.add.reduceat(counts[order], starts)
        name = _write_arrays(folder, symbols=symbols[starts], counts=counts)
        row = {"shard": [int(key[0])], "file": [name], "spectrum": [[*_spectrum(counts), int((counts > 2).sum())]], "total": [int(counts.sum())]}
        return pd.DataFrame(row)

    return merge


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more; usual values where counts are too few to tell."""
    plain = np.array([0.0, 0.5, 1.0, 1.5])
    if not (n1 and n2 and n3 and n4):
        return plain
    y = n1 / (n1 + 2 * n2)
    found = np.array([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.where((found > 0) & (found < [1, 1, 2, 3]), found, plain)


@dataclass
class PairModel:
    """Looks up counts and interpolated probabilities; cheap to send, opens its arrays where it is used."""

    folder: str
    shards: int
    context_files: dict[int, str]
    symbol_files: dict[int, str]
    total: int  # pairs counted
    distinct: int  # distinct contexts
    discounts: np.ndarray
    pair_types: int
    symbol_discounts: np.ndarray
    symbol_spectrum: list[int]  # symbols that follow one context, two, more
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def _array(self, name: str, part: str) -> np.ndarray:
        if (name, part) not in self._open:
            self._open[name, part] = _open_array(self.folder, name, part)
        return self._open[name, part]

    @cached_property
    def _uniform(self) -> float:
        """What every symbol gets, seen or not."""
        types = sum(self.symbol_spectrum)
        if not self.pair_types:
            return 1.0
        return float(self.symbol_discounts[1:] @ self.symbol_spectrum) / self.pair_types / (types + 1)

    def _find(self, files: dict[int, str], shards: np.ndarray, keys: np.ndarray, part: str):
        """For each shard that has one of the sorted ``keys``: its file, their range, places, and which were found."""
        begin = 0
        for shard, end in zip(*_runs(shards)):
            name = files.get(int(shard))
            if name is not None:
                own = self._array(name, part)
                at = np.minimum(np.searchsorted(own, keys[begin:end]), len(own) - 1)
                yield name, begin, end, at, own[at] == keys[begin:end]
            begin = end

    def context_stats(self, contexts: np.ndarray) -> np.ndarray:
        """For sorted context hashes: occurrences, and followers seen once, twice and more often."""
        out = np.zeros((len(contexts), 4), np.uint64)
        for name, begin, end, at, found in self._find(self.context_files, _shard_of(contexts, self.shards), contexts, "contexts"):
            out[begin:end][found] = self._array(name, "stats")[at[found]]
        return out

    def symbol_probability(self, hashes: np.ndarray) -> np.ndarray:
        """Lower-order probability of sorted symbol hashes: in how many contexts they were seen."""
        symbols = hashes >> np.uint64(24)
        times = np.zeros(len(symbols))
        for name, begin, end, at, found in self._find(self.symbol_files, _symbol_shard(symbols, self.shards), symbols, "symbols"):
            times[begin:end][found] = self._array(name, "counts")[at[found]]
        taken = self.symbol_discounts[np.minimum(times, 3).astype(np.int64)]
        return (times - taken) / max(self.pair_types, 1) + self._uniform

    def pair_counts(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Counts of pairs, sorted by context hash."""
        out = np.zeros(len(contexts))
        for name, begin, end, at, found in self._find(self.context_files, _shard_of(contexts, self.shards), contexts, "contexts"):
            keys = (at.astype(np.uint64) << SYMBOL_BITS | symbols[begin:end] >> np.uint64(24))[found]
            pairs = self._array(name, "pairs")
            place = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
            out[begin:end][found] = np.where(pairs[place] == keys, self._array(name, "counts")[place], 0)
        return out

    def log10_pairs(self, hashes: np.ndarray, stats: np.ndarray, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """log10 P(symbol | context) for pairs given as places in the sorted ``hashes``, sorted by context.

        ``stats`` holds ``context_stats(hashes)``.
        """
        lower = self.symbol_probability(hashes)[symbols]
        seen, *followers = stats[contexts].T.astype(float)
        counts = self.pair_counts(hashes[contexts], hashes[symbols])
        taken = self.discounts[np.minimum(counts, 3).astype(np.int64)]
        left_over = self.discounts[1:] @ np.stack(followers) if len(counts) else counts
        known = seen > 0
        at_least_one = np.where(known, seen, 1)
        return np.log10(np.where(known, (counts - taken + left_over * lower) / at_least_one, lower))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and where the run of each ends."""
    starts = _starts(values)
    return values[starts], np.append(starts[1:], len(values))


def build_pair_model(blocks: DataFrame, shards: int, job: str) -> PairModel:
    """Adds up rows of ``BLOCK`` and writes the model's arrays.

    Only file names and eight sums per shard reach the driver.
    """
    scratch = Scratch(blocks.sparkSession, job)
    folder = f"{scratch.root}/arrays"
    merged = scratch.keep(
        blocks.repartition(shards, "shard").groupBy("shard").applyInPandas(
            _numbered(_merge_contexts(folder, shards)), "shard int, " + _SHARD
        )
    )
    contexts = merged.where(F.col("target").isNull()).select("shard", "file", "spectrum", "total", "distinct").collect()
    carried = merged.where(F.col("target").isNotNull()).select("target", "symbols", "counts")
    symbols = scratch.keep(
        carried.repartition(shards, "target").groupBy("target").applyInPandas(
            _merge_symbols(folder), "shard int, file string, spectrum array<bigint>, total bigint"
        )
    ).collect()
    scratch.drop(merged)
    spectrum = np.sum([r["spectrum"] for r in contexts] or [[0] * 4], axis=0).tolist()
    followed = np.sum([r["spectrum"] for r in symbols] or [[0] * 5], axis=0).tolist()
    return PairModel(
        folder,
        shards,
        {r["shard"]: r["file"] for r in contexts},
        {r["shard"]: r["file"] for r in symbols},
        sum(r["total"] for r in contexts),
        sum(r["distinct"] for r in contexts),
        _discounts(*spectrum),
        sum(r["total"] for r in symbols),
        _discounts(*followed[:4]),
        [followed[0], followed[1], followed[4]],
    )


def _numbered(merge):
    """``merge`` of a group, with the group's shard in front of each row."""

    def run(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        rows = merge(blocks)
        rows.insert(0, "shard", int(key[0]))
        return rows

    return run
