"""Pack documents into training sequences of a fixed number of tokens.

Sum-of-squares packing: a document's remainder goes to the fill level that leaves
the smallest sum of squared counts of partly filled windows. The counts by level
are one array, so each choice is one vector operation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtvalue.llm.segments import WordMemo, gather, slices

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: Pieces are returned in batches of about this many bytes of ids.
BATCH_BYTES = 4_000_000

#: So many open windows are closed together, which bounds a task's memory.
MOST_OPEN = 2_000

#: One piece: document, its ids before the piece, ids, tokens of the document.
Piece = tuple[int, int, np.ndarray, int]


class SumOfSquaresPacker:
    """Places pieces of at most ``window`` ids into windows; ``closed`` gets full windows as lists of pieces."""

    def __init__(self, window: int):
        self.window = window
        self.open_at = np.zeros(window + 1, dtype=np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(window + 1)]
        self.closed: list[list[Piece]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for at in range(0, whole, self.window):
            self.closed.append([(doc_id, at, ids[at : at + self.window], len(ids))])
        if whole < len(ids):
            self._place((doc_id, whole, ids[whole:].copy(), len(ids)))
        if self.open_at.sum() > MOST_OPEN:
            self.settle()

    def _place(self, piece: Piece) -> None:
        """Moving a window from level h to h + size changes the sum of squares by 2 N(h + size) - 2 N(h) + 2."""
        size, counts = len(piece[2]), self.open_at
        levels = np.flatnonzero(counts[: self.window - size + 1])
        change = 2 * (counts[levels + size] - counts[levels]) + 2
        if len(levels) and levels[-1] + size == self.window:
            change[-1] = 1 - 2 * counts[levels[-1]]
        best, level, pieces = 2 * counts[size] + 1, 0, []
        if len(levels) and change.min() <= best:
            level = int(levels[len(levels) - 1 - np.argmin(change[::-1])])
            pieces = self.windows[level].pop()
            counts[level] -= 1
        pieces.append(piece)
        if level + size == self.window:
            self.closed.append(pieces)
        else:
            self.windows[level + size].append(pieces)
            counts[level + size] += 1

    def settle(self) -> None:
        """Close all open windows without padding.

        The emptiest windows are cut up to fill the fullest ones. What is left at the end is
        less than a window; it is cut into sequences whose lengths are powers of two.
        """
        todo = [pieces for level in reversed(self.windows) for pieces in level]
        self.windows = [[] for _ in range(self.window + 1)]
        self.open_at[:] = 0
        loose: list[Piece] = []
        i, j = 0, len(todo) - 1
        while i <= j:
            target, i = todo[i], i + 1
            room = self.window - sum(len(p[2]) for p in target)
            while room and (loose or i <= j):
                if not loose:
                    loose, j = todo[j], j - 1
                room -= self._move(loose, target, room)
            if room:
                loose = target
                break
            self.closed.append(target)
        left = sum(len(p[2]) for p in loose)
        while left:
            size, target = 1 << (left.bit_length() - 1), []
            room = size
            while room:
                room -= self._move(loose, target, room)
            self.closed.append(target)
            left -= size

    @staticmethod
    def _move(source: list[Piece], target: list[Piece], room: int) -> int:
        doc_id, start, ids, total = source.pop()
        if len(ids) > room:
            source.append((doc_id, start + room, ids[room:], total))
            ids = ids[:room]
        target.append((doc_id, start, ids, total))
        return len(ids)


@lru_cache(maxsize=1)
def word_tokens(tokenizer_file: str) -> WordMemo:
    """Token ids of each word, kept for the later tasks of a Python worker.

    The tokenizer drops white space and never joins words, so a text's ids are its words' ids.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def compute(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        ids = [e.ids for e in found]
        length = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return length, np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(length.sum()))

    return WordMemo(compute, most=2_000_000)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` tokens.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per piece
    (PIECE_SCHEMA): ``ids`` are little-endian unsigned 32-bit token ids. Each task packs the
    documents it reads, so nothing is shuffled, and a task that runs again packs them alike.
    Every sequence is full, or its length is a power of two. A null or empty text is the end
    id alone; repeated rows are packed as often as they occur; an empty table gives no rows.
    The tokenizer must split at white space and drop it.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_tokens(tokenizer_file)
        packer = SumOfSquaresPacker(window)
        next_id = TaskContext.get().partitionId() << 36
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for part in slices(batch.column(1)):
                start, end, first = part.words()
                at, length = memo.find(part.data, start, end) if len(start) else (start, start)
                ids = gather(memo.flat, at, length) if len(start) else np.zeros(0, dtype=np.uint32)
                bounds = np.concatenate([[0], np.cumsum(length)])[first]
                for row, a, b in zip(range(part.first, part.last), bounds[:-1], bounds[1:], strict=True):
                    packer.add(doc_ids[row], np.append(ids[a:b], np.uint32(end_id)))
                yield from emit(packer, next_id, BATCH_BYTES)
                next_id += packer.emitted
        packer.settle()
        yield from emit(packer, next_id, 0)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def emit(packer: SumOfSquaresPacker, next_id: int, least: int) -> Iterator[pa.RecordBatch]:
    """Return the closed windows once they hold ``least`` bytes; ``packer.emitted`` is how many left."""
    packer.emitted = 0
    if not packer.closed or len(packer.closed) * packer.window * 4 < least:
        return
    rows: list[tuple] = []
    for k, pieces in enumerate(packer.closed):
        offset = 0
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, next_id + k, offset))
            offset += len(ids)
    packer.emitted, packer.closed = len(packer.closed), []
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents table and describe each piece by the checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, f"{folder}/word_bpe_49k.json").select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
