"""Bring equal windows of different documents together, without comparing documents with each other.

A window is a fixed number of consecutive symbols (bytes or words) of one
document. Its anchor is the smallest hash among the short sequences in it, so
equal windows have equal anchors and neighbouring windows mostly share theirs.

1. Documents are dealt to chunks, and each chunk reports the anchors it holds.
2. Anchors that occur once in the whole corpus are dropped: no window around
   them repeats.
3. Around the others, each chunk cuts its texts into segments (neighbouring
   windows with one anchor) and sends them to the shard of that anchor.
   Identical segments of one chunk travel once. An anchor that is very frequent
   is not kept together: its windows are sent one by one, by their own hash.
4. Each shard indexes its segments and reports windows that also start earlier.
5. The reports go back to the chunks, which remove the covered symbols.

Every task therefore sees a bounded part of the corpus, however often one
passage is repeated, and a lost task is redone from its inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.inputs import keyed_text
from seriesflow.llm.word_arrays import scrambled

CHUNK_CHARS = 10_000_000
SHARDS_PER_CHUNK = 4
# Segments of one anchor in the whole corpus from which its windows are dealt out one by one.
FREQUENT = 4096
_STEP = 0x9E3779B97F4A7C15

ANCHOR_ROWS = "shard long, chunk long, anchors array<long>, counts array<long>"
SHARED_ROWS = "chunk long, anchors array<long>, frequent array<boolean>"
SEGMENT_ROWS = "shard long, chunk long, symbols binary, sizes array<int>, keys array<long>, rows array<int>, starts array<int>, done boolean"
REPEAT_ROWS = "chunk long, rows array<int>, starts array<int>, ends array<int>"


@dataclass
class SymbolBlock:
    """Symbols of the rows `first` to `last` of a chunk; `row_starts` has where each row begins, and the end.

    `codes` are the symbols as 64-bit hashes, `symbols` what is sent to the shards.
    """

    first: int
    last: int
    codes: np.ndarray
    symbols: np.ndarray
    row_starts: np.ndarray


# A reader turns the text column of a chunk into blocks of symbols.
Reader = Callable[[pa.Array], Iterator[SymbolBlock]]
# A search gets segments in document order (symbols, where each begins, and the end) and tells, for the
# window at each symbol, whether it also starts earlier.
Search = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def joined_hash(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` codes, by doubling and one overlapping step."""
    done, reach = codes, 1
    whole = np.zeros(max(len(codes) - length + 1, 0), np.uint64)
    at = 0
    while reach <= length:
        if length & reach:
            whole = whole * np.uint64(pow(_STEP, reach, 1 << 64)) + done[at:at + len(whole)]
            at += reach
        if 2 * reach <= length:
            done = done[:-reach] * np.uint64(pow(_STEP, reach, 1 << 64)) + done[reach:]
        reach *= 2
    return scrambled(whole)


def sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each `span` neighbouring values."""
    reach = 1
    while 2 * reach <= span:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = span - reach
    return pick(values[:-rest], values[rest:]) if rest else values


@dataclass
class Runs:
    """Neighbouring windows of a row that share an anchor: first window, number of windows, anchor, row.

    `seen` is 2 where the anchor lies at several places of the run, whose windows may then repeat each other.
    """

    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    row: np.ndarray
    seen: np.ndarray


def anchor_runs(block: SymbolBlock, window: int, length: int) -> Runs:
    if len(block.codes) < window:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(np.uint64), none, none)
    span = window - length + 1
    hashes = joined_hash(block.codes, length)
    anchors = sliding(hashes, span, np.minimum)
    new = np.ones(len(anchors), dtype=bool)
    new[1:] = anchors[1:] != anchors[:-1]
    edges = block.row_starts
    new[edges[edges < len(new)]] = True
    # Windows that run over the end of their row do not count.
    over = np.maximum(edges[1:] - window + 1, edges[:-1])
    new[over[over < len(new)]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(anchors)))
    row = np.searchsorted(edges, first, "right") - 1
    whole = first + window <= edges[row + 1]
    # Places whose hash is the anchor of some window; two in turn with one hash belong to the same run.
    around = np.pad(anchors, span - 1)
    places = np.flatnonzero(sliding(around, span, np.maximum) == hashes)
    doubled = places[:-1][hashes[places[1:]] == hashes[places[:-1]]]
    several = np.searchsorted(doubled, first + count + span - 1) > np.searchsorted(doubled, first)
    return Runs(first[whole], count[whole], anchors[first[whole]], row[whole], 1 + several[whole])


def _grouped(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the positions that hold it."""
    order = np.argsort(keys, kind="stable")
    values, starts = np.unique(keys[order], return_index=True)
    for value, part in zip(values.tolist(), np.split(order, starts[1:])):
        yield value, part


def ordered_chunk(table: pa.Table) -> tuple[np.ndarray, pa.Array, pa.Table]:
    """A chunk in one order whenever it is read: by key, then text. Null keys come last."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    ids = table["doc_id"].combine_chunks()
    keys = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
    return keys, table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string()), table


def _table(columns: dict[str, list], schema: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({name: pa.array(columns[name], kind) for name, kind in schema.items()})


_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())


def repeated_windows(docs: DataFrame, reader: Callable[[], Reader], search: Search, window: int, anchor: int,
                     chunks: int, often: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """Documents with their chunk, and per chunk the runs of windows that also start earlier.

    A run covers the symbols from `starts` to `ends` (exclusive) of the row
    `rows` in the chunk's own order. Windows of an anchor with `often` or more
    segments are dealt out one by one.
    """
    shards = chunks * SHARDS_PER_CHUNK
    dealt = keyed_text(docs).withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))

    def report(key: tuple, table: pa.Table) -> pa.Table:
        _, text, _ = ordered_chunk(table)
        runs = [anchor_runs(block, window, anchor) for block in reader()(text)]
        anchors, which = np.unique(np.concatenate([r.anchor for r in runs]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([r.seen for r in runs]), len(anchors)).astype(np.int64)
        out = {"shard": [], "chunk": [], "anchors": [], "counts": []}
        for shard, part in _grouped((anchors % np.uint64(chunks)).astype(np.int64)):
            out["shard"].append(shard)
            out["chunk"].append(key[0].as_py())
            out["anchors"].append(anchors[part].view(np.int64))
            out["counts"].append(counts[part])
        return _table(out, {"shard": pa.int64(), "chunk": pa.int64(), "anchors": _LONGS, "counts": _LONGS})

    def keep_shared(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        anchors = table["anchors"].combine_chunks()
        sizes = np.diff(anchors.offsets.to_numpy())
        flat, index = np.unique(anchors.flatten().to_numpy(), return_inverse=True)
        total = np.bincount(index, table["counts"].combine_chunks().flatten().to_numpy(), len(flat)).astype(np.int64)
        out = {"chunk": table["chunk"].to_pylist(), "anchors": [], "frequent": []}
        for part in np.split(index, np.cumsum(sizes)[:-1]):
            shared = part[total[part] > 1]
            out["anchors"].append(flat[shared])
            out["frequent"].append(total[shared] >= often)
        return _table(out, {"chunk": pa.int64(), "anchors": _LONGS, "frequent": pa.list_(pa.bool_())})

    def send(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        keys, text, _ = ordered_chunk(table)
        shared = shared.combine_chunks()
        wanted = shared["anchors"].combine_chunks().flatten().to_numpy().view(np.uint64)
        order = np.argsort(wanted)
        wanted, frequent = wanted[order], shared["frequent"].combine_chunks().flatten().to_numpy(zero_copy_only=False)[order]
        parts, known = [], np.zeros(0, np.uint64)
        for block in reader()(text):
            part, known = _segments(block, anchor_runs(block, window, anchor), wanted, frequent, known, window)
            parts.append(part)
        return _packed_segments(parts, keys, key[0].as_py(), shards, window)

    def look_up(key: tuple, table: pa.Table) -> pa.Table:
        return _search_shard(table, search, window)

    reports = dealt.groupBy("chunk").applyInArrow(report, ANCHOR_ROWS)
    common = reports.groupBy("shard").applyInArrow(keep_shared, SHARED_ROWS)
    segments = dealt.groupBy("chunk").cogroup(common.groupBy("chunk")).applyInArrow(send, SEGMENT_ROWS)
    return dealt, segments.groupBy("shard").applyInArrow(look_up, REPEAT_ROWS)


def _segments(block: SymbolBlock, runs: Runs, wanted: np.ndarray, frequent: np.ndarray, known: np.ndarray,
              window: int) -> tuple[tuple, np.ndarray]:
    """Segments of the wanted anchors in a block: symbols of each, its size, row, start and shard hash.

    Windows of frequent anchors whose hash is in `known`, or that come again in the block, are not copied: they
    are returned as runs (size, row, start) that repeat something. The second result is `known` with the new ones.
    """
    at = np.minimum(np.searchsorted(wanted, runs.anchor), max(len(wanted) - 1, 0))
    kept = np.flatnonzero(wanted[at] == runs.anchor) if len(wanted) else np.zeros(0, np.int64)
    first, count, target, row = runs.first[kept], runs.count[kept], runs.anchor[kept], runs.row[kept]
    single = frequent[at[kept]] if len(kept) else np.zeros(0, dtype=bool)
    again_size = again_row = again_first = np.zeros(0, np.int64)
    if single.any():
        each = np.repeat(np.flatnonzero(single), count[single])
        inner = np.arange(len(each)) - np.repeat(np.cumsum(count[single]) - count[single], count[single])
        alone = first[each] + inner
        hashes = joined_hash(block.codes, window)[alone]
        _, new = np.unique(hashes, return_index=True)
        new = np.sort(new[~np.isin(hashes[new], known)])
        known = np.concatenate([known, hashes[new]])
        again = np.delete(np.arange(len(alone)), new)
        edges = np.flatnonzero((np.diff(alone[again], prepend=-2) != 1) | (np.diff(row[each[again]], prepend=-1) != 0))
        again_size = np.diff(np.append(edges, len(again))) + window - 1
        again_row, again_first = row[each[again[edges]]], alone[again[edges]]
        first, target = np.concatenate([first[~single], alone[new]]), np.concatenate([target[~single], hashes[new]])
        row = np.concatenate([row[~single], row[each[new]]])
        count = np.concatenate([count[~single], np.ones(len(new), np.int64)])
    size = count + window - 1
    ends = np.cumsum(size)
    place = np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - size - first, size)
    return (block.symbols[place], size, block.first + row, first - block.row_starts[row], target,
            again_size, block.first + again_row, again_first - block.row_starts[again_row]), known


def _packed_segments(parts: list[tuple], keys: np.ndarray, chunk: int, shards: int, window: int) -> pa.Table:
    """One row per shard with the chunk's distinct segments; later copies within the chunk are reported as done."""
    out = {name: [] for name in ("shard", "chunk", "symbols", "sizes", "keys", "rows", "starts", "done")}
    schema = {"shard": pa.int64(), "chunk": pa.int64(), "symbols": pa.binary(), "sizes": _INTS, "keys": _LONGS,
              "rows": _INTS, "starts": _INTS, "done": pa.bool_()}
    if not parts:
        return _table(out, schema)
    symbols, size, row, start, target, *again = (np.concatenate(x) for x in zip(*parts))
    ends = np.cumsum(size)
    weighted = scrambled(symbols.astype(np.uint64) + np.uint64(1)) * _place_weights(size)
    sums = np.add.reduceat(weighted, ends - size) if len(size) else np.zeros(0, np.uint64)
    content = scrambled(sums + size.astype(np.uint64))
    order = np.lexsort((start, row, content))
    new = np.ones(len(order), dtype=bool)
    new[1:] = content[order[1:]] != content[order[:-1]]
    later = np.sort(order[~new])
    kept = np.sort(order[new])

    def add(shard: int, picked: bytes, size: np.ndarray, row: np.ndarray, start: np.ndarray, done: bool) -> None:
        values = shard, chunk, picked, size, keys[row], row, start, done
        for column, value in zip(out.values(), values):
            column.append(value)

    repeats = [np.concatenate([part[later], more]) for part, more in zip((size, row, start), again)]
    if len(repeats[0]):
        add(chunk % shards, b"", *repeats, True)
    for shard, part in _grouped((target[kept] % np.uint64(shards)).astype(np.int64)):
        part = kept[part]
        picked = np.concatenate([symbols[ends[i] - size[i]:ends[i]] for i in part.tolist()])
        add(shard, picked.tobytes(), size[part], row[part], start[part], False)
    return _table(out, schema)


def _place_weights(size: np.ndarray) -> np.ndarray:
    """An odd number for each place within segments of the given sizes."""
    longest = int(size.max(initial=0))
    weights = scrambled(np.arange(1, longest + 1, dtype=np.uint64)) | np.uint64(1)
    ends = np.cumsum(size)
    return weights[np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - size, size)]


def _search_shard(table: pa.Table, search: Search, window: int) -> pa.Table:
    """Search a shard's segments and return, per chunk, the runs of windows that also start earlier."""
    out = {name: [] for name in ("chunk", "rows", "starts", "ends")}
    sent = {"chunk": [], "size": [], "key": [], "row": [], "start": []}
    symbols = []
    for line in table.to_batches():
        for i in range(line.num_rows):
            get = lambda name: line.column(name)[i].values.to_numpy()
            if line.column("done")[i].as_py():
                out["chunk"].append(line.column("chunk")[i].as_py())
                out["rows"].append(get("rows"))
                out["starts"].append(get("starts"))
                out["ends"].append(get("starts") + get("sizes"))
                continue
            size = get("sizes").astype(np.int64)
            raw = line.column("symbols")[i].as_buffer()
            symbols.append(np.frombuffer(raw, np.uint8 if raw.size == size.sum() else np.uint64))
            sent["chunk"].append(np.full(len(size), line.column("chunk")[i].as_py()))
            for name, source in (("size", size), ("key", get("keys")), ("row", get("rows")), ("start", get("starts"))):
                sent[name].append(source)
    if symbols:
        chunk, size, key, row, start = (np.concatenate(sent[n]) for n in ("chunk", "size", "key", "row", "start"))
        flat, begins = np.concatenate(symbols), np.cumsum(size) - size
        order = np.lexsort((start, row, key))
        size, begins = size[order], begins[order]
        ends = np.cumsum(size)
        text = flat[np.arange(int(ends[-1])) - np.repeat(ends - size - begins, size)]
        repeated = search(text, np.append(ends - size, ends[-1]), window)
        edge = np.diff(repeated.astype(np.int8), prepend=0, append=0)
        opens, closes = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        owner = np.searchsorted(ends, opens, "right")
        shift = start[order[owner]] - (ends - size)[owner]
        source, rows = chunk[order[owner]], row[order[owner]]
        for value, part in _grouped(source):
            out["chunk"].append(value)
            out["rows"].append(rows[part])
            out["starts"].append((opens + shift)[part])
            out["ends"].append((closes + shift + window - 1)[part])
    return _table(out, {"chunk": pa.int64(), "rows": _INTS, "starts": _INTS, "ends": _INTS})


def covered_symbols(repeats: pa.Table, rows: int) -> Callable[[int, int, np.ndarray], np.ndarray]:
    """From the runs reported to a chunk, a function that marks the covered symbols of a block of rows."""
    repeats = repeats.combine_chunks()
    row, start, end = (repeats[n].combine_chunks().flatten().to_numpy().astype(np.int64) for n in ("rows", "starts", "ends"))
    order = np.argsort(row, kind="stable")
    row, start, end = row[order], start[order], end[order]
    bounds = np.searchsorted(row, np.arange(rows + 1))

    def mark(first: int, last: int, row_starts: np.ndarray) -> np.ndarray:
        mine = slice(bounds[first], bounds[last])
        base = row_starts[row[mine] - first]
        cover = np.zeros(int(row_starts[-1]) + 1, np.int32)
        np.add.at(cover, base + start[mine], 1)
        np.add.at(cover, base + end[mine], -1)
        return np.cumsum(cover)[:-1] > 0

    return mark


def chunk_count(docs: DataFrame, chunk_chars: int = CHUNK_CHARS, text: str = "text") -> int:
    """Chunks of about `chunk_chars` characters each."""
    chars = docs.agg(F.coalesce(F.sum(F.length(text).cast("long")), F.lit(0))).first()[0]
    return 1 + int(chars) // chunk_chars
