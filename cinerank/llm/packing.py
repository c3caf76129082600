"""Cost-balanced packing of tokenised documents into fixed-length training sequences.

A piece of n tokens costs ``n + n * n / ATTENTION_SCALE``: linear layers plus
attention within the piece.  Documents are assigned in descending order, each
to the sequence of the lowest cost with remaining capacity; what does not fit
there goes on to the next such sequence.  So all sequences of a block are full
but one.

Every Spark partition packs its own documents in blocks of bounded size: no
document is shuffled, and memory does not grow with the input.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tokens import encoder, vocabulary_path

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
ATTENTION_SCALE = 2048
#: Tokens packed together; each block leaves at most one sequence that is not full.
BLOCK_TOKENS = 1 << 22

_PIECES = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32()))])


def piece_cost(length: int) -> float:
    return length + length * length / ATTENTION_SCALE


def pack_lengths(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Assign documents of these lengths to ``ceil(sum / capacity)`` sequences.

    Returns ``(document, start, length, sequence, offset)`` for every piece.
    Documents longer than a sequence first fill whole sequences of their own.
    Ties go to the earlier document and the earlier sequence.
    """
    pieces, rests, sequence = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if length > whole:
            rests.append((whole - length, doc, whole))
    total = -sum(rest[0] for rest in rests)
    rooms = [capacity] * (total // capacity) + [total % capacity] * (total % capacity > 0)
    sequences = [(0.0, i, 0) for i in range(len(rooms))]
    for left, doc, start in sorted(rests):
        while left:
            cost, i, used = heapq.heappop(sequences)
            size = min(-left, rooms[i] - used)
            pieces.append((doc, start, size, sequence + i, used))
            start, left = start + size, left + size
            if used + size < rooms[i]:
                heapq.heappush(sequences, (cost + piece_cost(size), i, used + size))
    return pieces


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, end_of_text: int = END_OF_TEXT) -> DataFrame:
    """One row for each piece of each document, with its token ids and place.

    Columns: the document's id, ``start`` and ``length`` in its ids,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence
    and ``ids``.  Every document ends with ``end_of_text``; a null or empty text
    is that id alone.  Repeated rows are packed as documents of their own, a
    null id stays null, other columns are ignored, and an empty table gives no rows.
    """
    vocabulary = vocabulary or vocabulary_path()
    kept = docs.select(F.col(doc_id).alias(doc_id), F.col(text).cast("string").alias("_text"))
    id_kind = kept.schema[doc_id].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_of_text], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        names, ids, tokens = [], [], 0
        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1)):
                names.append(name)
                ids.append(encode(value.as_py() or "") + end)
                tokens += len(ids[-1]) // 4
                if tokens >= BLOCK_TOKENS:
                    block, used = _block(names, ids, first, capacity)
                    yield block
                    first, names, ids, tokens = first + used, [], [], 0
        if names:
            yield _block(names, ids, first, capacity)[0]

    columns = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    return kept.mapInArrow(pack, f"`{doc_id}` {id_kind}, {columns}")


def _block(names: list[pa.Scalar], ids: list[bytes], first: int, capacity: int) -> tuple[pa.RecordBatch, int]:
    lengths = [len(x) // 4 for x in ids]
    pieces = pack_lengths(lengths, capacity)
    doc, start, size, sequence, offset = np.array(pieces, np.int64).T
    parts = [memoryview(ids[d])[4 * s:4 * (s + n)] for d, s, n, _, _ in pieces]
    crc = np.fromiter(map(zlib.crc32, parts), np.int64, len(parts))
    flat = np.frombuffer(b"".join(parts), "<i4")
    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]).astype(np.int32), flat)
    names = pa.array([n.as_py() for n in names], names[0].type).take(pa.array(doc))
    columns = [names, start, size, crc, np.array(lengths)[doc], sequence + first, offset, lists]
    schema = pa.schema([("id", names.type), *_PIECES])
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                      schema=schema), int(sequence.max()) + 1
