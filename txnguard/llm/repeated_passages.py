"""Passages of 50 bytes or more that an earlier document also holds, and the texts without them.

Of every 50-byte string its anchor is the 16-byte string in it with the smallest hash: equal strings have equal
anchors, and neighbours mostly share theirs. So a text becomes pieces, one for each anchor with all the strings around
it. Three steps follow; documents are packed into blocks, so that Spark moves few and large rows.

1. Anchors are counted by hash. Pieces whose anchor no other document has can't repeat and go no further.
2. The other pieces are dealt by anchor. A task drops the strings whose 44 bytes around the anchor no other piece has,
   builds Burrows-Wheeler transforms of the rest and merges them (:mod:`txnguard.llm.transforms`), which groups equal
   50-byte strings, and finds the first document of each group.
3. The answers return to their blocks, where the bytes that they cover are cut out.

Equal pieces of a block travel once. An anchor that many blocks have, such as that of a license's first line, has as
many pieces as there are texts before it; its pieces are cut finer and dealt by 44 bytes instead of 16.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm import transforms
from txnguard.workspace import new_run_dir

#: Bytes of the strings that must not repeat, and of their anchors.
LENGTH, ANCHOR = 50, 16
#: Bytes of text in a block, and of all text for each of the buckets that pieces are dealt to.
BLOCK_BYTES, BUCKET_BYTES = 16 << 20, 3 << 20
#: Blocks that must have an anchor for its pieces to be cut into parts of so many strings.
COMMON_BLOCKS, PART = 1000, 7
_LAST = np.iinfo(np.int64).max
_WINDOWS = LENGTH - ANCHOR + 1
_CHUNK = 1 << 16


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _rows(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """``width`` bytes of ``data`` from each place on, as rows; zeros follow its end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, width)[at]


def _names(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each place on."""
    words = np.zeros((len(at), -(-width // 8) * 8), np.uint8)
    words[:, :width] = _rows(data, at, width)
    name = np.zeros(len(at), np.uint64)
    for word in words.view("<u8").T:
        name = _mix((name ^ word) * np.uint64(0x9E3779B97F4A7C15))
    return name


def anchors(data: np.ndarray) -> np.ndarray:
    """The anchor's place for the 50-byte string from each place on; the leftmost of equal ones."""
    found = []
    for start in range(0, max(0, len(data) - LENGTH + 1), _CHUNK):
        part = data[start : start + _CHUNK + LENGTH - 1]
        h, width = part.astype(np.uint64) + np.uint64(1), 1
        while width < ANCHOR:
            h = h[:-width] * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64)) + h[width:]
            width *= 2
        least, width = (_mix(h) & ~np.uint64(0x1FFFF)) | np.arange(len(h), dtype=np.uint64), 1
        while width < _WINDOWS:
            step = min(width, _WINDOWS - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        found.append((least & np.uint64(0x1FFFF)).astype(np.int32) + np.int32(start))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def pieces(data: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
    """The pieces of texts that end at ``end``: first string, number of strings, anchor, its name, and the text's number."""
    at = anchors(data)
    begin = np.concatenate([[0], end[:-1]])
    edges = np.sort(np.concatenate([np.flatnonzero(at[1:] != at[:-1]) + 1, begin, np.maximum(begin, end - LENGTH + 1)]))
    edges = edges[(edges < len(at)) & (np.diff(edges, prepend=-1) != 0)]
    count = np.diff(np.append(edges, len(at)))
    kept = edges + LENGTH <= end[np.searchsorted(end, edges, side="right")]
    first, count = edges[kept], count[kept]
    anchor = at[first]
    return {"first": first, "count": count, "anchor": anchor, "name": _names(data, anchor, ANCHOR), "text": np.searchsorted(end, first, side="right")}


def _cut(found: dict[str, np.ndarray], data: np.ndarray) -> dict[str, np.ndarray]:
    """Each piece in parts of strings that begin at most PART - 1 bytes apart, named by all the bytes they share."""
    parts = []
    for top in range(0, _WINDOWS, PART):
        low = np.maximum(found["first"], found["anchor"] - top - PART + 1)
        high = np.minimum(found["first"] + found["count"] - 1, found["anchor"] - top)
        some = low <= high
        part = {k: v[some] for k, v in found.items()} | {"first": low[some], "count": (high - low + 1)[some]}
        parts.append(part | {"name": _names(data, part["anchor"] - top, LENGTH - PART + 1)})
    return {k: np.concatenate([p[k] for p in parts]) for k in found}


def _list(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _packed(data: bytes) -> bytes:
    """Bytes compressed harder than by default: texts are moved three times, and compressed once."""
    return pa.Codec("zstd", compression_level=5).compress(data, asbytes=True)


def _unpacked(table: pa.Table, row: int = 0) -> np.ndarray:
    return np.frombuffer(pa.decompress(table["data"][row].as_py(), table["n_bytes"][row].as_py(), "zstd"), np.uint8)


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column].combine_chunks()).to_numpy(zero_copy_only=False)


_BLOCK = "block long, n_bytes long, data binary, doc_id array<long>, end array<long>"


def _pack(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Documents in blocks of about ``most`` bytes, or one document where that is longer."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    ids, texts, size = [], [], 0

    def block() -> pa.RecordBatch:
        end = np.cumsum([len(t) for t in texts])
        data = b"".join(texts)
        columns = [pa.array([number]), pa.array([len(data)]), pa.array([_packed(data)]), pa.array([ids], pa.list_(pa.int64())), _list(end)]
        return pa.RecordBatch.from_arrays(columns, names=["block", "n_bytes", "data", "doc_id", "end"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            text = text.as_buffer().to_pybytes() if text.is_valid else b""
            if texts and size + len(text) > most:
                yield block()
                number, ids, texts, size = number + 1, [], [], 0
            ids.append(doc_id.as_py())
            texts.append(text)
            size += len(text)
    if texts:
        yield block()


def _keys(name: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each name, and what tells names of a bucket apart."""
    return ((name >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), (name & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _list_anchors(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each bucket the anchors of a block; those that several of its documents have are listed twice."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for row in range(len(table)):
            found = pieces(_unpacked(table, row), _numbers(table.slice(row, 1), "end"))
            bucket, key = _keys(found["name"], buckets)
            order = np.argsort((bucket << 32) | key, kind="stable")
            bucket, key, text = bucket[order], key[order], found["text"][order]
            new = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(key, prepend=-1) != 0))
            last = np.append(new[1:], len(key)) - 1
            kept = np.repeat(new, 1 + (text[new[: len(last)]] != text[last[: len(new)]]) if len(key) else 0)
            bucket, key = bucket[kept], key[kept].astype(np.uint32).view(np.int32)
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            offsets = pa.array(np.append(starts, len(key)), pa.int32())
            columns = [pa.array(np.full(len(starts), table["block"][row].as_py())), pa.array(bucket[starts], pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(key))]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "anchors"])


def _find_repeated(table: pa.Table, common_blocks: int) -> pa.Table:
    """Of each block the anchors that another document has, and whether ``common_blocks`` blocks have them."""
    each = _numbers(table, "anchors")
    row = np.repeat(np.arange(len(table)), pc.list_value_length(table["anchors"]).to_numpy())
    _, which, times = np.unique(each, return_inverse=True, return_counts=True)
    again = np.concatenate([[False], (each[1:] == each[:-1]) & (row[1:] == row[:-1])])
    kept = (times[which] > 1) & ~again
    offsets = pa.array(np.searchsorted(row[kept], np.arange(len(table) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v[kept])) for v in (each, times[which] >= common_blocks)]
    return pa.Table.from_arrays([table["block"], table["bucket"], *lists], names=["block", "bucket", "anchors", "common"])


_PIECES = "block long, bucket int, n_bytes long, data binary, size array<tinyint>, anchor array<tinyint>, owner array<long>, which array<int>, first array<int>, count array<tinyint>"


def _select(block: pa.Table, repeated: pa.Table, buckets: int) -> pa.Table:
    """A block's pieces that may repeat: a row for each bucket with different ones, and one (bucket -1) for where they are."""
    schema = ["block", "bucket", "n_bytes", "data", "size", "anchor", "owner", "which", "first", "count"]
    data, ids = _unpacked(block), _ids(block)
    found = pieces(data, _numbers(block, "end"))
    bucket, key = _keys(found["name"], buckets)
    listed = np.repeat(repeated["bucket"].to_numpy().astype(np.int64), pc.list_value_length(repeated["anchors"]).to_numpy()) << 32
    listed |= _numbers(repeated, "anchors").view(np.uint32).astype(np.int64)
    order = np.argsort(listed)
    at = np.minimum(np.searchsorted(listed[order], (bucket << 32) | key), max(0, len(listed) - 1))
    match = listed[order][at] == ((bucket << 32) | key) if len(listed) else np.zeros(len(key), bool)
    common = match & _numbers(repeated, "common")[order][at] if len(listed) else match
    rare, often = ({k: v[m] for k, v in found.items()} for m in (match & ~common, common))
    found = {k: np.concatenate([v, _cut(often, data)[k]]) for k, v in rare.items()} if common.any() else rare
    # the first of equal pieces is that of the smallest id
    order = np.argsort(ids[found["text"]], kind="stable")
    found = {k: v[order] for k, v in found.items()}
    bucket, size = _keys(found["name"], buckets)[0], found["count"] + LENGTH - 1
    anchor = (found["anchor"] - found["first"]).astype(np.int8)
    width = LENGTH + _WINDOWS - 1
    rows = np.zeros((len(size), width + 5), np.uint8)
    rows[:, :4] = bucket.astype(">u4").view(np.uint8).reshape(-1, 4)
    rows[:, 4:-1] = np.where(np.arange(width) < size[:, None], _rows(data, found["first"], width), 0)
    rows[:, -1] = size
    _, one, which = np.unique(rows.view(f"S{width + 5}").ravel(), return_index=True, return_inverse=True)
    number = block["block"][0].as_py()
    out = [[number, -1, 0, None, None, None, None, which.astype(np.int32), found["first"].astype(np.int32), found["count"].astype(np.int8)]]
    starts = np.flatnonzero(np.diff(bucket[one], prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(one))):
        own = one[start:end]
        text = rows[own, 4:-1][np.arange(width) < size[own][:, None]]
        out.append([number, int(bucket[own[0]]), len(text), _packed(text.tobytes()), size[own].astype(np.int8), anchor[own], ids[found["text"][own]], None, None, None])
    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int8()), pa.list_(pa.int8()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int8())]
    return pa.Table.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=schema)


def _ids(block: pa.Table) -> np.ndarray:
    """The documents' ids; a missing one is after all others."""
    return pc.fill_null(pc.list_flatten(block["doc_id"].combine_chunks()), _LAST).to_numpy()


def first_owners(data: np.ndarray, size: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each place of the pieces the smallest owner of a piece with the same LENGTH bytes; _LAST where fewer follow."""
    end = np.cumsum(size)
    cuts = np.unique(np.append(np.searchsorted(end, np.arange(0, end[-1], transforms.MOST_BYTES), side="left"), len(size)))
    letters, orders = [], []
    for low, high in zip(cuts[:-1], cuts[1:]):
        begin = end[low] - size[low]
        letter, further = transforms.circles(data[begin : end[high - 1]], size[low:high])
        order = transforms.suffix_order(letter, further, LENGTH)
        letters.append(letter[order])
        orders.append((order + begin).astype(np.int32))
    source = np.repeat(np.arange(len(orders), dtype=np.min_scalar_type(len(orders))), [len(o) for o in orders])
    order = np.concatenate(orders)
    after = (np.repeat(end, size) - np.arange(len(data))).astype(np.int16)
    before = (np.repeat(size, size) - after).astype(np.int16)
    whole = order[after[order] >= LENGTH]
    first = before == 0
    before[first], after[first] = after[first], 0
    place, group = transforms.merge(np.concatenate(letters), before[order], after[order], source, LENGTH)
    owners = np.empty(len(whole), np.int64)
    owners[place] = np.repeat(owner, size)[whole]
    least = np.minimum.reduceat(owners, np.flatnonzero(np.diff(group, prepend=-1)))
    out = np.full(len(data), _LAST)
    out[whole] = least[group[place]]
    return out


def _shared(data: np.ndarray, size: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each piece the stretch, as first place and size, of all strings that another piece may have; size 0 if none.

    Equal strings have their anchor at the same place, so they are in parts (:func:`_cut`) of the same name.
    """
    begin = np.cumsum(size) - size
    parts = _cut({"first": begin, "count": size - LENGTH + 1, "anchor": begin + anchor, "name": begin, "piece": np.arange(len(size))}, data)
    _, which, times = np.unique(parts["name"], return_inverse=True, return_counts=True)
    first, count, piece = (parts[k][times[which] > 1] for k in ("first", "count", "piece"))
    low, high = np.full(len(size), len(data)), np.zeros(len(size), np.int64)
    np.minimum.at(low, piece, first)
    np.maximum.at(high, piece, first + count + LENGTH - 1)
    return low, np.maximum(high - low, 0)


def _resolve(table: pa.Table) -> pa.Table:
    """For each piece of a bucket, as bits, which of its strings an earlier document has."""
    data = np.concatenate([_unpacked(table, row) for row in range(len(table))])
    size, owner = _numbers(table, "size").astype(np.int64), _numbers(table, "owner")
    begin = np.cumsum(size) - size
    # pieces that several blocks have are looked at once, for the smallest of their owners
    width = LENGTH + _WINDOWS - 1
    order = np.argsort(owner, kind="stable")
    rows = np.zeros((len(size), width + 1), np.uint8)
    rows[:, :-1] = np.where(np.arange(width) < size[order][:, None], _rows(data, begin[order], width), 0)
    rows[:, -1] = size[order]
    _, one, which = np.unique(rows.view(f"S{width + 1}").ravel(), return_index=True, return_inverse=True)
    text, own_size = rows[one, :-1][np.arange(width) < size[order][one][:, None]], size[order][one]
    first = np.repeat(owner[order][one], own_size)
    low, shared = _shared(text, own_size, _numbers(table, "anchor")[order][one])
    some = shared > 0
    if some.any():
        low, shared = low[some], shared[some]
        places = np.arange(shared.sum()) + np.repeat(low - np.cumsum(shared) + shared, shared)
        first[places] = np.minimum(first[places], first_owners(text[places], shared, first[low]))
    start = np.empty(len(size), np.int64)
    start[order] = (np.cumsum(own_size) - own_size)[which]
    bits = np.zeros(len(size), np.int64)
    for i in range(_WINDOWS):
        bits |= (first[np.minimum(start + i, len(first) - 1)] < owner).astype(np.int64) * (i < size - LENGTH + 1) << i
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *pc.list_value_length(table["size"]).to_pylist()]), pa.int32()), pa.array(bits))
    return pa.Table.from_arrays([table["block"], table["bucket"], lists], names=["block", "bucket", "bits"])


_RESULT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _remove(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Each document of a block without the bytes that its repeated strings cover."""
    data, end, ids = _unpacked(block), _numbers(block, "end"), _ids(block)
    starts = [np.zeros(0, np.int64)]
    answers = answers.sort_by("bucket")
    places = answers.filter(pc.equal(answers["bucket"], -1))
    if len(places):
        which, first, count = (_numbers(places, c).astype(np.int64) for c in ("which", "first", "count"))
        bits, owner = _numbers(answers.filter(pc.greater(answers["bucket"], -1)), "bits"), ids[np.searchsorted(end, first, side="right")]
        smallest = np.full(len(bits), _LAST)
        np.minimum.at(smallest, which, owner)
        # equal pieces of the block travelled as one, that of the smallest id; the others repeat it
        bits = np.where(owner > smallest[which], -1, bits[which]) if len(which) else bits
        starts += [first[(i < count) & (bits >> i & 1 == 1)] + i for i in range(_WINDOWS)]
    at = np.sort(np.concatenate(starts))
    text = np.searchsorted(end, at, side="right")
    new = np.flatnonzero((np.diff(at, prepend=-LENGTH - 1) > LENGTH) | (np.diff(text, prepend=-1) != 0))
    opens, closes, text = at[new], at[np.append(new[1:], len(at)) - 1][: len(new)] + LENGTH, text[new]
    start = np.concatenate([[0], end[:-1]])
    spans = pa.StructArray.from_arrays([pa.array(opens - start[text]), pa.array(closes - start[text])], names=["start", "end"])
    view = memoryview(data)
    left = b"".join(view[a:b] for a, b in zip([0, *closes.tolist()], [*opens.tolist(), len(data)]))
    size = end - start - np.bincount(text, weights=closes - opens, minlength=len(end)).astype(np.int64)
    offsets = pa.array(np.cumsum([0, *size]), pa.int64())
    kept = pa.Array.from_buffers(pa.large_binary(), len(end), [None, offsets.buffers()[1], pa.py_buffer(left)])
    rows = pa.array(np.searchsorted(text, np.arange(len(end) + 1)), pa.int32())
    columns = [pc.list_flatten(block["doc_id"].combine_chunks()), pa.array(end - start), pa.ListArray.from_arrays(rows, spans), kept.cast(pa.binary())]
    return pa.Table.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, common_blocks: int = COMMON_BLOCKS) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for each row of (doc_id, text); other columns are ignored.

    A byte goes if it is in a string of LENGTH bytes that a document with a smaller id also holds. ``spans`` are the
    stretches that went, as byte places of the UTF-8 text, and ``kept`` is the rest; a cut may fall inside a character.
    Null texts count as empty. A missing id is after all others; rows with the same id don't count as earlier than
    each other.
    """
    blocks = _stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(partial(_pack, most=block_bytes), _BLOCK), "text_blocks")
    buckets = 1 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES
    listed = blocks.mapInArrow(partial(_list_anchors, buckets=buckets), "block long, bucket int, anchors array<int>")
    repeated = listed.groupBy("bucket").applyInArrow(lambda t: _find_repeated(t, common_blocks), "block long, bucket int, anchors array<int>, common array<boolean>")
    selected = _stored(blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(partial(_select, buckets=buckets), _PIECES), "repeated_pieces")
    resolved = selected.where("bucket >= 0").select("block", "bucket", "n_bytes", "data", "size", "anchor", "owner").groupBy("bucket").applyInArrow(_resolve, "block long, bucket int, bits array<long>")
    places = selected.where("bucket < 0").select("block", "bucket", "which", "first", "count")
    answers = places.unionByName(resolved, allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_remove, _RESULT)
