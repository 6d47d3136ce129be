"""Pack tokenized documents into fixed-length training sequences with balanced cost.

The cost of a piece of text is linear in its tokens plus quadratic for attention within it.
Pieces are placed in descending cost, each into the cheapest sequence that still has room for
it. A piece that fits nowhere whole is cut to fill the sequence with the most room.

Each task packs its documents in rounds of a bounded number of tokens, so neither memory nor
any shuffle grows with the corpus. The sequences of a round exactly hold its tokens: all are
full but a few whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
ROUND_TOKENS = 1 << 21
# Attention costs as much as everything linear when a piece has this many tokens.
EVEN_TOKENS = 512
END_OF_TEXT = 0
# How byte-level BPE cuts text before merging: contractions, words, numbers, signs, space.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_bpe(path: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    It gives the ids that ``tokenizers`` gives without special tokens added, several times
    faster. The vocabulary has to number its merges in the order in which they apply.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # The file writes each byte as one printable character: itself, or the next from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def piece_cost(tokens: int) -> float:
    return tokens + tokens * tokens / EVEN_TOKENS


def place(lengths: list[int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Assign documents of these lengths to sequences of at most ``room`` tokens.

    Returns (document, start, length, sequence, offset) pieces. ``room`` is a power of two.
    """
    total = sum(lengths)
    sizes = [room] * (total // room) + [1 << b for b in reversed(range(room.bit_length())) if total % room >> b & 1]
    waiting = [(-min(n - s, room), d, s) for d, n in enumerate(lengths) for s in range(0, n, room)]
    heapq.heapify(waiting)
    # Open sequences by the room they have left, and the lowest cost for each such room.
    by_room: list[list[tuple[float, int]]] = [[] for _ in range(room + 1)]
    for i, size in enumerate(sizes):
        by_room[size].append((0.0, i))
    cheapest = np.array([s[0][0] if s else np.inf for s in by_room])
    pieces = []
    while waiting:
        need, document, start = heapq.heappop(waiting)
        need = -need
        left = need + int(cheapest[need:].argmin())
        if cheapest[left] == np.inf:
            left = int(np.flatnonzero(cheapest < np.inf)[-1])
        cost, i = heapq.heappop(by_room[left])
        length = min(need, left)
        pieces.append((document, start, length, i, sizes[i] - left))
        if length < left:
            heapq.heappush(by_room[left - length], (cost + piece_cost(length), i))
        for r in (left, left - length):
            cheapest[r] = by_room[r][0][0] if by_room[r] else np.inf
        if length < need:
            heapq.heappush(waiting, (length - need, document, start + length))
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``length`` in the document's tokens,
    ``ids`` (little-endian 32-bit token ids), ``doc_tokens``, ``sequence_id`` and ``offset``.

    Each document ends in token 0, so a null or empty text is that token alone. Sequences
    have no gaps; all hold ``sequence_tokens`` tokens or a smaller power of two. Rows that
    repeat are packed each. Other columns are ignored. An empty table gives no pieces.
    """
    if sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(tokenizer_path).encode_to_numpy
        context = TaskContext.get()
        next_id = context.partitionId() << 36 if context else 0
        names, texts, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            sizes = [len(t) // 4 for t in texts]
            rows = sorted(place(sizes, sequence_tokens), key=lambda p: (p[3], p[4]))
            document, start, length, sequence, offset = (np.array(c, dtype="i8") for c in zip(*rows))
            ids = [texts[d][4 * s:4 * (s + n)] for d, s, n in zip(document.tolist(), start.tolist(), length.tolist())]
            columns = [pa.array(names, id_type).take(pa.array(document)), start, length, pa.array(ids, pa.binary()),
                       np.array(sizes, dtype="i8")[document], sequence + next_id, offset]
            next_id += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            id_type = batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                texts.append(encode(text.as_py() or "", allowed_special="all").astype("<u4", copy=False).tobytes() + end)
                held += len(texts[-1]) // 4
                if held >= ROUND_TOKENS:
                    yield packed()
                    names, texts, held = [], [], 0
        if texts:
            yield packed()

    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of each piece's tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
