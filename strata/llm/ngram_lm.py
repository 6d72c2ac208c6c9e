"""A Kneser-Ney n-gram model counted by Spark and read by workers from memory-mapped arrays."""

from __future__ import annotations

import io
import os
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from strata.sources.storage import run_dir

#: Tokens whose n-grams are merged at once, on average.  They are a part of a file of the model.
FILE_TOKENS = 2_000_000
#: Parts are files of their own while there are few, as powers of two: up to so many, and so many share one at most.
LONE_PARTS, SHARED_PARTS = 6, 2
#: Documents that a worker splits into words at once, and n-grams that it counts before it sends them on.
SLICE_DOCS, HELD_KEYS = 1_000, 6_000_000
#: Words of the longest n-grams.
ORDER = 3
#: Files of a model that a worker holds in memory where it cannot map them, and that it maps at once.
HELD_FILES, MAPPED_FILES = 64, 20_000
#: N-grams whose statistics share a file and, of these, the ones summed at once, as powers of two.
WORD_BITS, SUMMED_BITS = 21, 20
#: Bits of an n-gram that make up its key; what more there are choose its files.
KEY_BITS = 64

#: An odd factor scatters keys evenly over 64 bits, and its inverse brings them back.
SCATTER = 0x9E3779B97F4A7C15
GATHER = pow(SCATTER, -1, 1 << 64)

COUNTS = "part int, keys binary, counts binary"


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """``array`` as a .npy file in a shared folder.

    A repeated task finds the file of its first attempt, which holds the same, and
    leaves it: not every store lets a file take the place of another.
    """
    store, path = fs.FileSystem.from_uri(folder)
    target = f"{path}/{name}.npy"
    if store.get_file_info(target).type != fs.FileType.NotFound:
        return
    array, head = np.ascontiguousarray(array), io.BytesIO()
    np.lib.format.write_array_header_1_0(head, np.lib.format.header_data_from_array_1_0(array))
    part = f"{path}/{name}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        out.write(head.getvalue())
        out.write(array.reshape(-1).view(np.uint8))
    store.move(part, target)


class SharedArrays:
    """Arrays of a shared folder, memory-mapped when first read.

    Files of a folder that is no mounted path cannot be mapped.  They are read into
    memory, where the HELD_FILES used last stay; nothing is copied to a local disk.
    """

    def __init__(self, folder: str):
        self.folder, self.open = folder, {}

    def __getitem__(self, name: str) -> np.ndarray:
        array = self.open.pop(name, None)
        if array is None:
            store, path = fs.FileSystem.from_uri(f"{self.folder}/{name}.npy")
            mapped = isinstance(store, fs.LocalFileSystem)
            while len(self.open) >= (MAPPED_FILES if mapped else HELD_FILES):
                del self.open[next(iter(self.open))]
            # A mapped array needs no open file, so their number has no tight limit.
            with pa.memory_map(path) if mapped else store.open_input_file(path) as file:
                np.lib.format.read_magic(file)
                shape, _, kind = np.lib.format.read_array_header_1_0(file)
                array = np.frombuffer(file.read_buffer(), kind).reshape(shape)
        self.open[name] = array
        return array


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, each token's place among them, and the place behind each text's last token.

    Words are what ASCII white space separates, with A-Z in lower case.  Each text
    is closed by an end token, whose hash is that of the empty word.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    encoded = lists.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words] + [xxhash.xxh64_intdigest(b"")], dtype=np.uint64)
    tokens = encoded.indices.to_numpy()
    text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    real = pc.binary_length(encoded.dictionary).to_numpy()[tokens] > 0  # outer white space leaves empty words
    tokens, text = tokens[real], text[real]
    ends = np.cumsum(np.bincount(text, minlength=len(lists)) + 1)
    all_tokens = np.full(len(tokens) + len(lists), len(words), dtype=np.int64)
    all_tokens[np.arange(len(tokens)) + text] = tokens
    return hashes, all_tokens, ends


def _order(keys: np.ndarray, width: int, exact: bool = True) -> np.ndarray:
    """Places of keys of ``width`` bits in their order; if not ``exact``, perhaps by their leading bits only.

    A key's place is sorted with it, in the bits that keys leave free or in their last
    ones, which is much faster than np.argsort.
    """
    place_bits = max(1, len(keys).bit_length())
    if exact and width + place_bits > 64:
        return np.argsort(keys, kind="stable")
    free, places = np.uint64(min(64 - width, place_bits)), np.uint64((1 << place_bits) - 1)
    return (np.sort(keys.astype(np.uint64) << free & ~places | np.arange(len(keys), dtype=np.uint64)) & places).astype(np.int64)


def _distinct(keys: np.ndarray, width: int, exact: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Keys in :func:`_order`, and the place of each one given among them.  If not ``exact``, some may repeat."""
    order = _order(keys, width, exact)
    ordered = keys[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)]
    back = np.empty(len(keys), np.int64)
    back[order] = np.cumsum(first) - 1
    return ordered[first], back


def _counted(keys: list[np.ndarray], counts: list[np.ndarray], width: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    all_keys, all_counts = np.concatenate(keys), np.concatenate(counts)
    order = _order(all_keys, width)
    all_keys, all_counts = all_keys[order], all_counts[order]
    first = np.flatnonzero(np.concatenate([[True], all_keys[1:] != all_keys[:-1]]))
    return all_keys[first], np.add.reduceat(all_counts, first)


def _squeezed(numbers: np.ndarray) -> bytes:
    """Sorted numbers as their differences, compressed byte by byte: high bytes are mostly zero."""
    steps = np.diff(numbers.astype(np.uint64), prepend=np.uint64(0))
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unsqueezed(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in as many bytes as the greatest one needs, and that number before them."""
    kind = np.min_scalar_type(int(counts.max()))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def _wide(data: pa.Scalar) -> np.ndarray:
    data = data.as_buffer()
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def _runs(parts: np.ndarray | list[int], cuts: np.ndarray | list[int], keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each of ``parts``, with its sorted keys and their counts."""
    rows = [(int(f), _squeezed(keys[a:b]), _narrow(counts[a:b])) for f, a, b in zip(parts, cuts, cuts[1:]) if b > a]
    f, k, c = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(f, pa.int32()), pa.array(k, pa.binary()), pa.array(c, pa.binary())], ["part", "keys", "counts"])


def _by_part(lane: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row for each part of a lane, which holds the keys that share their first ``bits`` bits."""
    parts = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    cuts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]]))
    return _runs(parts[cuts[:-1]].astype(np.int64) + (lane << bits), cuts, keys, counts)


def _shared_bits(bits: int) -> int:
    """How many of the ``bits`` that name a part tell the parts of one file apart."""
    return min(SHARED_PARTS, max(0, bits - LONE_PARTS))


def _count(docs: DataFrame, keys_of, bits: int) -> DataFrame:
    """Counts of the keys that ``keys_of`` finds in texts, by lane, summed within each task and dealt to parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = defaultdict(lambda: ([], [])), 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_DOCS):
                for lane, keys in keys_of(batch.column(0).slice(at, SLICE_DOCS)):
                    distinct, n = np.unique(keys, return_counts=True)
                    found[lane][0].append(distinct)
                    found[lane][1].append(n)
                    held += len(distinct)
                if held > HELD_KEYS:
                    yield from (_by_part(lane, *_counted(*runs), bits) for lane, runs in found.items())
                    found.clear()
                    held = 0
        yield from (_by_part(lane, *_counted(*runs), bits) for lane, runs in found.items())

    return docs.select("text").mapInArrow(run, COUNTS)


def _by_group(counts: DataFrame, shared: int) -> GroupedData:
    """Rows of ``counts`` by file, which holds 2 ** ``shared`` parts."""
    return counts.groupBy(F.shiftright("part", shared).alias("file"))


def _parts(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """The parts of a file in their order, each with its rows."""
    for part in pc.unique(table.column("part")).sort():
        yield part.as_py(), table.filter(pc.equal(table.column("part"), part))


def _merged(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct keys of each part with the sums of their counts, in no more bytes than these need."""
    for _, rows in _parts(table):
        keys, counts = _counted([_unsqueezed(k.as_py()) for k in rows.column("keys")], [_wide(c) for c in rows.column("counts")])
        yield keys, counts.astype(np.min_scalar_type(int(counts.max())))


def _discounts(n: list[int]) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4.

    Where these are too few to tell, 0.5 is taken off.
    """
    if not all(n):
        return [0.0, 0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    found = [1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
    return [0.0, *(x if 0 < x < i else 0.5 for i, x in enumerate(found, 1))]


def _tally(counts: np.ndarray) -> list[int]:
    return [int((counts == i).sum()) for i in (1, 2, 3, 4)]


def _write_counts(folder: str, name: str, counts: np.ndarray) -> None:
    """Counts as single bytes; those of 255 or more are listed with their places."""
    large = np.flatnonzero(counts >= 255)
    write_array(folder, name, np.minimum(counts, 255).astype(np.uint8))
    write_array(folder, f"{name}-large", np.stack([large, counts[large].astype(np.int64)]))


def _read_counts(arrays: SharedArrays, name: str, places: np.ndarray) -> np.ndarray:
    counts = arrays[name][places].astype(np.int64)
    large = np.flatnonzero(counts == 255)
    if len(large):
        listed = arrays[f"{name}-large"]
        counts[large] = listed[1][np.searchsorted(listed[0], places[large])]
    return counts


def _packed(stats: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of five statistics in 16 bits each, and those with larger numbers behind their places, from ``first``."""
    total, once, twice, more, left = stats.T
    fits = (more == 0) & (once < 16) & (twice < 8) & (left < 256) & (total == once + 2 * twice)
    listed = np.flatnonzero(~fits)
    large = np.column_stack([listed + first, stats[listed]])
    return (np.where(fits, left | once << 8 | twice << 12, 0xFFFF).astype(np.uint16),
            large.astype(np.min_scalar_type(int(large.max(initial=0)))))


def _stats(arrays: SharedArrays, length: int, numbers: np.ndarray) -> np.ndarray:
    """The five statistics of n-grams of ``length`` words by number; zeros for -1.

    They are: the counts of all words that follow; how many words follow with a
    count of 1, of 2 and of more; and how many words stand before.
    """
    distinct, back = _distinct(numbers + 1, int(numbers.max(initial=0) + 1).bit_length())
    distinct = distinct - 1
    out = np.zeros((len(distinct), 5), np.int64)
    files = distinct >> WORD_BITS
    cuts = np.flatnonzero(np.concatenate([[True], files[1:] != files[:-1], [True]])) if len(files) else []
    for a, b in zip(cuts, cuts[1:]):
        if files[a] < 0:
            continue
        name, places = f"stats{length}-{files[a]}", distinct[a:b] & ((1 << WORD_BITS) - 1)
        try:
            packed = arrays[name][places].astype(np.int64)
        except FileNotFoundError:  # a model of no texts
            continue
        once, twice = packed >> 8 & 15, packed >> 12
        rows = np.column_stack([once + 2 * twice, once, twice, np.zeros_like(once), packed & 255])
        large = np.flatnonzero(packed == 0xFFFF)
        if len(large):
            listed = arrays[f"{name}-large"]
            rows[large] = listed[np.searchsorted(listed[:, 0], places[large]), 1:]
        out[a:b] = rows
    return out[back]


@dataclass
class Grams:
    """The n-grams of ``length`` words, each known by the number of all but its last word, and that word.

    Both make up a key without loss, scattered over its bits.  Where they have more
    than KEY_BITS bits, the last ones of the word name a lane of files instead.  In
    a lane the first bits of a key name the file, the next ones a bucket in it, and only
    the others are stored.  A file is written part by part.  An n-gram's number is its place in all files; the number
    behind the last stands for a text's start.
    """

    length: int
    shorter: int  # n-grams of one word less
    words: int
    part_bits: int
    offsets: list[int] = field(default_factory=lambda: [0])
    off: list[float] = field(default_factory=list)

    def __post_init__(self) -> None:
        width = max(1, self.words.bit_length() + self.shorter.bit_length())
        self.lane_bits = max(0, width - KEY_BITS)
        self.width = width - self.lane_bits
        self.word_width = np.uint64(self.words.bit_length() - self.lane_bits)
        bits = max(0, self.part_bits - self.lane_bits)
        self.shared = _shared_bits(bits)
        self.bits = bits - self.shared  # that name a file of a lane

    @property
    def files(self) -> int:
        return 1 << self.bits + self.lane_bits

    @property
    def size(self) -> int:
        return self.offsets[-1]

    def keys(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Keys within the lanes of their words."""
        both = before.astype(np.uint64) << self.word_width | words.astype(np.uint64) >> np.uint64(self.lane_bits)
        return (both << np.uint64(64 - self.width)) * np.uint64(SCATTER)

    def by_lane(self, before: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        keys = self.keys(before, words)
        if not self.lane_bits:
            yield 0, keys
            return
        lanes = words & (1 << self.lane_bits) - 1
        for lane in np.unique(lanes).tolist():
            yield lane, keys[lanes == lane]

    def _apart(self, lane: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What :meth:`keys` was given."""
        both = keys * np.uint64(GATHER) >> np.uint64(64 - self.width)
        words = (both & ((np.uint64(1) << self.word_width) - np.uint64(1))).astype(np.int64)
        return (both >> self.word_width).astype(np.int64), words << self.lane_bits | lane

    def _split(self, keys: np.ndarray, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
        rest = keys << np.uint64(self.bits)
        stored = max(1, self.width - self.bits - bucket_bits)
        low = rest << np.uint64(bucket_bits) >> np.uint64(64 - stored)
        return (rest >> np.uint64(64 - bucket_bits)).astype(np.int64), low.astype(np.uint32 if stored <= 32 else np.uint64)

    def write(self, folder: str, file: int, parts: Iterator[tuple[np.ndarray, np.ndarray]], counted: bool) -> int:
        """Writes a file from its parts' sorted keys and counts, these if ``counted``.  Returns how many keys it has."""
        low, counts, sizes = [], [], np.zeros(0, np.int64)
        for keys, n in parts:
            if not len(sizes):
                bucket_bits = self.shared + max(1, (len(keys) // 8).bit_length())
                sizes = np.zeros(1 << bucket_bits, np.int64)
            buckets, rest = self._split(keys, bucket_bits)
            sizes += np.bincount(buckets, minlength=len(sizes))
            low.append(rest)
            counts.append(n if counted else n[:0])
        write_array(folder, f"grams{self.length}-{file}", np.concatenate(low))
        write_array(folder, f"buckets{self.length}-{file}", np.concatenate([[0], np.cumsum(sizes)]).astype(np.uint32))
        if counted:
            _write_counts(folder, f"counts-{file}", np.concatenate(counts))
        return int(sizes.sum())

    def read(self, arrays: SharedArrays, file: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams at ``places`` of a file: number of all but the last word, and that word."""
        starts, low = arrays[f"buckets{self.length}-{file}"], arrays[f"grams{self.length}-{file}"]
        bucket_bits = (len(starts) - 1).bit_length() - 1
        stored = max(1, self.width - self.bits - bucket_bits)
        buckets = np.searchsorted(starts, places, side="right").astype(np.uint64) - np.uint64(1)
        rest = buckets << np.uint64(64 - bucket_bits) | low[places].astype(np.uint64) << np.uint64(64 - stored) >> np.uint64(bucket_bits)
        lane, first = divmod(file, 1 << self.bits)
        return self._apart(lane, rest >> np.uint64(self.bits) | (np.uint64(first << 64 - self.bits) if self.bits else np.uint64(0)))

    def parts_at(self, arrays: SharedArrays, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, back = _distinct(numbers, self.size.bit_length())
        before, words = np.zeros((2, len(distinct)), np.int64)
        cuts = np.searchsorted(distinct, self.offsets)
        for file in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[file], cuts[file + 1])
            before[part], words[part] = self.read(arrays, int(file), distinct[part] - self.offsets[file])
        return before[back], words[back]

    def find(self, arrays: SharedArrays, before: np.ndarray, words: np.ndarray, counted: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each n-gram's number (-1: unknown) and, if ``counted``, its stored count."""
        numbers, counts = np.full(len(words), -1, np.int64), np.zeros(len(words), np.int64)
        known = (before >= 0) & (words >= 0)
        lanes = words & (1 << self.lane_bits) - 1
        for lane in np.unique(lanes[known]).tolist() if self.lane_bits else [0]:
            self._find(arrays, lane, before, words, np.flatnonzero(known & (lanes == lane)), numbers, counts if counted else None)
        return numbers, counts

    def _find(self, arrays: SharedArrays, lane: int, before: np.ndarray, words: np.ndarray, known: np.ndarray,
              numbers: np.ndarray, counts: np.ndarray | None) -> None:
        """Fills in ``numbers`` and ``counts`` at the places ``known``, whose words are of one lane."""
        keys, back = _distinct(self.keys(before[known], words[known]), 64, exact=False)
        found, n = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        files = keys >> np.uint64(64 - self.bits) if self.bits else np.zeros(len(keys), np.uint64)
        cuts = np.flatnonzero(np.concatenate([[True], files[1:] != files[:-1], [True]])) if len(keys) else []
        for a, b in zip(cuts, cuts[1:]):
            file = int(files[a]) + (lane << self.bits)
            if file + 1 >= len(self.offsets) or self.offsets[file] == self.offsets[file + 1]:
                continue
            starts, stored = arrays[f"buckets{self.length}-{file}"], arrays[f"grams{self.length}-{file}"]
            buckets, low = self._split(keys[a:b], (len(starts) - 1).bit_length() - 1)
            at, end = starts[buckets].astype(np.int64), starts[buckets + 1].astype(np.int64)
            last, final = end, len(stored) - 1
            for _ in range(int((end - at).max()).bit_length()):  # binary search in all buckets at once
                middle = at + end >> 1
                less = (stored[np.minimum(middle, final)] < low) & (at < end)
                at, end = np.where(less, middle + 1, at), np.where(less, end, middle)
            there = np.flatnonzero((at < last) & (stored[np.minimum(at, final)] == low))
            found[a:b][there] = at[there] + self.offsets[file]
            if counts is not None:
                n[a:b][there] = _read_counts(arrays, f"counts-{file}", at[there])
        numbers[known] = found[back]
        if counts is not None:
            counts[known] = n[back]


@dataclass
class NgramModel:
    """Where the arrays of a model are, and its totals.

    ``words-i`` has sorted word hashes, ``word-counts-i`` their counts; a word's
    number is its place in all ``words`` files.  ``grams`` has the n-grams of two
    words and more.  The longest have counts; of all others ``stats`` files tell
    what follows them and how many words stand before them (see :func:`_stats`).
    """

    folder: str
    word_bits: int
    offsets: list[int]
    tokens: int
    grams: list[Grams] = field(default_factory=list)
    off_left: list[float] = field(default_factory=list)
    left_tally: list[int] = field(default_factory=list)

    @property
    def words(self) -> int:
        """Distinct words, the end token included."""
        return self.offsets[-1]


def _find(arrays: SharedArrays, name: str, bits: int, keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
    """For sorted ``keys``: each file that can hold some, which ones, their places in it and whether they are there."""
    files = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], files[1:] != files[:-1]])) if len(keys) else []
    for a, b in zip(starts, [*starts[1:], len(keys)]):
        file = int(files[a])
        try:
            stored = arrays[f"{name}-{file}"]
        except FileNotFoundError:  # no key of the corpus begins with these bits
            continue
        places = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
        yield file, slice(a, b), places, stored[places] == keys[a:b]


def _numbers(arrays: SharedArrays, bits: int, offsets: list[int], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number (-1: unknown) and count."""
    order = np.argsort(hashes)
    numbers, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
    for file, part, places, there in _find(arrays, "words", bits, hashes[order]):
        at = order[part][there]
        numbers[at] = places[there] + offsets[file]
        counts[at] = arrays[f"word-counts-{file}"][places[there]]
    return numbers, counts


def _before(numbers: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
    """The number that stands one token earlier; ``start`` at the start of a text."""
    before = np.concatenate([[start], numbers[:-1]])
    before[ends[:-1]] = start
    return before


def _without_first(shorter: list[Grams], arrays: SharedArrays, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Numbers of n-grams less their first word; ``shorter`` has all lengths from two words to one less than theirs."""
    words = [word]
    for grams in reversed(shorter):
        start = before == grams.size
        earlier, last = grams.parts_at(arrays, np.where(start, 0, before))
        words.append(np.where(start, grams.words, last))
        before = np.where(start, grams.shorter, earlier)
    number = words.pop()
    for grams in shorter:
        word = words.pop()
        start = word == grams.words  # only starts stand before a start
        number = np.where(start, grams.size, grams.find(arrays, number, np.where(start, -1, word))[0])
    return number


def train(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """A model of all texts of ``docs`` with n-grams of up to ``order`` words (2 or more), counted by bounded tasks.

    Every count covers every text; nothing is pruned.  There is one pass over the
    texts for each length.  Tasks send sorted runs of keys, one for each file of the
    model, and one task merges a file's runs.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    folder = run_dir(spark, "llm", "ngrams")
    folder = folder if "://" in folder else f"file://{os.path.abspath(folder.removeprefix('file:'))}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part_bits = max(0, docs.count() // 4096).bit_length()
    shared = _shared_bits(part_bits)
    word_bits = part_bits - shared

    def save_words(key: tuple, table: pa.Table) -> pa.Table:
        hashes, counts = (np.concatenate(x) for x in zip(*_merged(table)))
        write_array(folder, f"words-{key[0].as_py()}", hashes)
        write_array(folder, f"word-counts-{key[0].as_py()}", counts)
        return pa.table({"file": [key[0].as_py()], "words": [len(hashes)], "tokens": [int(counts.sum())]})

    def word_keys(texts: pa.Array) -> list[tuple[int, np.ndarray]]:
        hashes, tokens, _ = words_of(texts)
        return [(0, hashes[tokens])]

    files = _by_group(_count(docs, word_keys, part_bits), shared).applyInArrow(save_words, "file long, words long, tokens long").collect()
    sizes = {f.file: f.words for f in files}
    offsets = np.cumsum([0, *(sizes.get(i, 0) for i in range(1 << word_bits))]).tolist()
    n_words, n_tokens = offsets[-1], sum(f.tokens for f in files)
    model = NgramModel(folder, word_bits, offsets, n_tokens)
    for length in range(2, order + 1):
        shorter = model.grams[-1].size if model.grams else n_words
        grams = Grams(length, shorter, n_words, max(0, n_tokens // FILE_TOKENS).bit_length())
        _count_grams(docs, model, grams, length == order)
        model.grams.append(grams)
    tally = None
    for grams in reversed(model.grams):
        own, left = _save_stats(spark, model, grams, order)
        grams.off = _discounts(tally or own)
        tally = left[:4]
    model.off_left, model.left_tally = _discounts(tally), [*left[:2], left[4]]
    return model


def _count_grams(docs: DataFrame, model: NgramModel, grams: Grams, longest: bool) -> None:
    """Writes the files of ``grams``; ``model`` has all shorter ones."""
    arrays = SharedArrays(model.folder)

    def keys(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        hashes, tokens, ends = words_of(texts)
        words = _numbers(arrays, model.word_bits, model.offsets, hashes)[0][tokens]
        numbers, start = words, model.words
        for shorter in model.grams:
            numbers, start = shorter.find(arrays, _before(numbers, ends, start), words)[0], shorter.size
        return grams.by_lane(_before(numbers, ends, start), words)

    def save(key: tuple, table: pa.Table) -> pa.Table:
        file = key[0].as_py()
        return pa.table({"file": [file], "size": [grams.write(model.folder, file, _merged(table), longest)]})

    files = _by_group(_count(docs, keys, grams.bits + grams.shared), grams.shared).applyInArrow(save, "file long, size long").collect()
    sizes = {f["file"]: f["size"] for f in files}
    grams.offsets = np.cumsum([0, *(sizes.get(i, 0) for i in range(grams.files))]).tolist()


def _save_stats(spark: SparkSession, model: NgramModel, grams: Grams, order: int) -> tuple[list[int], list[int]]:
    """Writes the statistics of the n-grams one word shorter than ``grams``.

    Returns how many of ``grams`` have a count of 1, 2, 3 and 4, and how many of the
    shorter ones have 1, 2, 3, 4 and more than 2 words before them.
    """
    arrays, shorter = SharedArrays(model.folder), model.grams[: grams.length - 2]
    summed = min(SUMMED_BITS, WORD_BITS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                file, part = divmod(number, 1 << grams.shared)
                size = grams.offsets[file + 1] - grams.offsets[file]
                places = np.arange(size * part >> grams.shared, size * (part + 1) >> grams.shared)
                if not len(places):
                    continue
                if grams.length == order:
                    counts = _read_counts(arrays, f"counts-{file}", places)
                else:
                    counts = _stats(arrays, grams.length, places + grams.offsets[file])[:, 4]
                before, word = grams.read(arrays, file, places)
                ending = _without_first(shorter, arrays, before, word)
                one = np.ones_like(counts)
                # Statistics 0 to 4 of an n-gram have keys that follow each other.
                stats, n = _counted([before << 3, before << 3 | np.minimum(counts, 3), ending << 3 | 4], [counts, one, one],
                                    grams.shorter.bit_length() + 3)
                parts = stats >> summed + 3
                cuts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]]))
                yield _runs(parts[cuts[:-1]], cuts, stats & ((1 << summed + 3) - 1), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1], pa.int32()), pa.array([b""], pa.binary()), pa.array([np.array(_tally(counts), np.int64).tobytes()], pa.binary())],
                    ["part", "keys", "counts"])

    def save(key: tuple, table: pa.Table) -> pa.Table:
        file = key[0].as_py()
        if file < 0:
            tally = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table.column("counts"))
            return pa.table({"file": [file], "tally": [tally.tolist()]})
        size = min(1 << WORD_BITS, grams.shorter + 1 - (file << WORD_BITS))
        packed, listed, tally = np.zeros(size, np.uint16), [], np.zeros(5, np.int64)
        for part, runs in _parts(table):
            first = (part << summed) - (file << WORD_BITS)
            stats = np.zeros(8 << summed, np.int64)
            for k, c in zip(runs.column("keys"), runs.column("counts"), strict=True):
                stats[_unsqueezed(k.as_py()).astype(np.int64)] += _wide(c)
            stats = stats.reshape(-1, 8)[:, :5][: size - first]
            packed[first : first + len(stats)], large = _packed(stats, first)
            listed.append(large)
            tally += [*_tally(stats[:, 4]), int((stats[:, 4] > 2).sum())]
        name = f"stats{grams.length - 1}-{file}"
        write_array(model.folder, name, packed)
        write_array(model.folder, f"{name}-large", np.concatenate(listed))
        return pa.table({"file": [file], "tally": [tally.tolist()]})

    n_parts = grams.files << grams.shared
    runs = spark.range(0, n_parts, 1, n_parts).mapInArrow(read, COUNTS)
    rows = _by_group(runs, WORD_BITS - summed).applyInArrow(save, "file long, tally array<long>").collect()
    own = next((r.tally for r in rows if r.file < 0), [0] * 4)
    return own, [sum(r.tally[i] for r in rows if r.file >= 0) for i in range(5)]


def token_scores(model: NgramModel, arrays: SharedArrays, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 probability and training count of each token, and the place behind each text's last one."""
    hashes, tokens, ends = words_of(texts)
    numbers, counts = _numbers(arrays, model.word_bits, model.offsets, hashes)
    # A word alone: how many words it follows, less a discount that all words share evenly.
    pairs = model.grams[0].size
    stats, off = _stats(arrays, 1, np.append(numbers, model.words)), np.array(model.off_left)
    lefts, start = stats[:-1, 4], stats[-1:]
    spare = float(np.dot(off[1:], model.left_tally)) / max(1, pairs)
    alone = (lefts - off[np.minimum(lefts, 3)]) / max(1, pairs)
    alone += (spare if pairs else 1.0) / (model.words + 1)
    # Each longer n-gram adds its share and leaves the rest to the shorter ones.
    chance, words = alone[tokens], numbers[tokens]
    shorter, first, stats = words, model.words, stats[tokens]
    for grams in model.grams:
        longest = grams is model.grams[-1]
        shorter, n = grams.find(arrays, _before(shorter, ends, first), words, counted=longest)
        followed, off = np.concatenate([start, stats[:-1]]), np.array(grams.off)
        followed[ends[:-1]] = start
        if not longest:
            stats = _stats(arrays, grams.length, np.append(shorter, grams.size))
            stats, start = stats[:-1], stats[-1:]
            n = stats[:, 4]
        seen = np.maximum(followed[:, 0], 1)
        # Written out, as a matrix product would keep all cores busy from each task.
        taken = followed[:, 1] * off[1] + followed[:, 2] * off[2] + followed[:, 3] * off[3]
        left_over = np.where(followed[:, 0] > 0, taken / seen, 1.0)
        chance = (n - off[np.minimum(n, 3)]) / seen + left_over * chance
        first = grams.size
    return np.log10(chance), counts[tokens], ends


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Each document's log10 probability under ``model``, beside that of single words.

    Returns doc_id, n_tokens (words and one end), n_known (those that the model has
    seen), train_tokens, base_score (add-one estimate of single words) and score.
    Perplexity is ``10 ** (-score / n_tokens)``.  Null and empty texts are an end
    alone.  One row per row of ``docs``; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = SharedArrays(model.folder)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_DOCS):
                batch = whole.slice(at, SLICE_DOCS)
                scores, counts, ends = token_scores(model, arrays, batch.column(1))
                starts = np.concatenate([[0], ends[:-1]])
                base = np.log10((counts + 1) / (model.tokens + model.words + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ends - starts), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                     pa.array(np.full(len(ends), model.tokens)), pa.array(np.add.reduceat(base, starts)),
                     pa.array(np.add.reduceat(scores, starts))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {columns}")
