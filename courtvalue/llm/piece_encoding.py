"""SentencePiece encoding that keeps, for every piece, the bytes of the source it stands for.

The text is first normalised with the model's compiled character map: at each
position the longest matching prefix is replaced, and every output byte records
the source byte it came from. Pieces are then found in the normalised text, and
their boundaries are carried back to the source through that record.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtvalue.llm.segments import SLICE_BYTES, WordMemo, gather, slices

ENCODED_SCHEMA = "doc_id long, ids binary, ends binary, decoded string"
SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class CharacterMap:
    """The compiled map: a double-array trie over source bytes, and the replacement strings."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, dtype="<u4", count=size // 4, offset=4).tolist() if blob else []
        self.texts = blob[4 + size :]

    def longest(self, raw: bytes, at: int) -> tuple[int, int]:
        """Length of the longest mapped prefix of raw[at:] (0: none) and where its replacement begins."""
        units, found = self.units, (0, 0)
        node = self._child(0)
        for i in range(at, len(raw)):
            node ^= raw[i]
            unit = units[node]
            if unit & 0x800000FF != raw[i]:
                break
            node ^= self._child_of(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        return found

    def _child(self, node: int) -> int:
        return node ^ self._child_of(self.units[node])

    @staticmethod
    def _child_of(unit: int) -> int:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)

    def replacement(self, at: int) -> bytes:
        return self.texts[at : self.texts.index(b"\0", at)]


class Normaliser:
    """Normalised bytes of a text, with the source offset of each byte and of the end."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.plain = not self.map.units and not self.squeeze

    def __call__(self, raw: bytes) -> tuple[bytes, np.ndarray]:
        if not raw:
            return b"", np.zeros(1, dtype=np.int64)
        if self.plain:
            start = np.arange(len(raw) + 1)
            return (b" " + raw, np.concatenate([[0], start])) if self.prefix else (raw, start)
        out, source = bytearray(), []
        at = 0
        while at < len(raw):
            length, text = self.map.longest(raw, at) if self.map.units else (0, 0)
            if length:
                new = self.map.replacement(text)
            else:
                lead = raw[at]
                length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new = raw[at : at + length]
            if self.squeeze and (not out or out[-1] == 0x20):
                new = new.lstrip(b" ")
            out += new
            source += [at] * len(new)
            at += length
        end = len(raw)
        while self.squeeze and out and out[-1] == 0x20:
            end = source.pop()
            out.pop()
        if out and self.prefix:
            out, source = bytearray(b" ") + out, [source[0], *source]
        return bytes(out), np.array([*source, end], dtype=np.int64)


class PieceCodec:
    """Encoder and decoder of one model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        self.normalise = Normaliser(spec.normalizer_spec)
        self.prefix = spec.normalizer_spec.add_dummy_prefix or spec.normalizer_spec.remove_extra_whitespaces
        self.begin, self.end = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        surfaces = [self._surface(p, spec.trainer_spec.unk_surface) for p in spec.pieces]
        #: Pieces hold a space only at their front, so words can be encoded one by one.
        self.by_word = all(SPACE not in p.piece.lstrip(SPACE) for p in spec.pieces if p.type != CONTROL)
        self.surface_length = np.array([len(s) for s in surfaces], dtype=np.int64)
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length
        self.surface = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self.unknown = np.array([p.type == UNKNOWN for p in spec.pieces])
        # The text is normalised here, so the segmenter gets it as it is.
        spec.normalizer_spec.precompiled_charsmap = b""
        spec.normalizer_spec.add_dummy_prefix = spec.normalizer_spec.remove_extra_whitespaces = False
        spec.normalizer_spec.name = "identity"
        self.segmenter = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.memo = WordMemo(self._segment)

    @staticmethod
    def _surface(piece, unknown: str) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        if piece.type == CONTROL:
            return b""
        return (unknown if piece.type == UNKNOWN else piece.piece.replace(SPACE, " ")).encode()

    def _segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per piece an id and its number of normalised bytes, packed as id << 32 | bytes."""
        texts = [w.decode() for w in words]
        found = self.segmenter.encode(texts, num_threads=1)
        length = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for x in found for i in x), dtype=np.int64, count=int(length.sum()))
        size = self.surface_length[ids]
        first = np.cumsum(length) - length
        # One-character spaces may be written as a longer symbol, and unknown pieces have any length.
        for k in np.unique(np.searchsorted(first, np.flatnonzero(self.unknown[ids]), side="right") - 1):
            pieces = self.segmenter.encode(texts[k], return_type="proto").pieces
            size[first[k] : first[k] + length[k]] = [len(p.surface.encode()) for p in pieces]
        for k, word in enumerate(words):
            if SPACE.encode() in word:
                pieces = self.segmenter.encode(texts[k], return_type="proto").pieces
                size[first[k] : first[k] + length[k]] = [len(p.surface.encode()) for p in pieces]
        return length, ids << 32 | size

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
        """For each text: its ids with begin and end, the source byte where each piece ends, the decoded text."""
        normal = [self.normalise(t) for t in texts]
        data = np.frombuffer(b"".join(n for n, _ in normal), dtype=np.uint8)
        bounds = np.cumsum([0, *(len(n) for n, _ in normal)])
        if len(data):
            start, end = self._words(data, bounds)
            at, length = self.memo.find(data, start, end)
            packed = gather(self.memo.flat, at, length)
            pieces = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(start, bounds)]
        else:
            packed, pieces = np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
        ids, ends = packed >> 32, np.cumsum(packed & 0xFFFFFFFF)
        shown = self.surface_length[ids]
        surface = gather(self.surface, self.surface_start[ids], shown).tobytes()
        shown = np.concatenate([[0], np.cumsum(shown)])
        for k, (_, source) in enumerate(normal):
            a, b = pieces[k], pieces[k + 1]
            own = source[ends[a:b] - bounds[k]]
            text = surface[shown[a] : shown[b]]
            if self.prefix and text.startswith(b" "):
                text = text[1:]
            yield (
                np.concatenate([[self.begin], ids[a:b], [self.end]]).astype("<u4"),
                np.concatenate([[0], own, own[-1:] if len(own) else [0]]).astype("<u4"),
                text,
            )

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of spaces with the word that follows; whole texts if pieces may cross a space."""
        opens = np.zeros(len(data), dtype=bool)
        if self.by_word:
            space = data == 0x20
            opens[1:] = space[1:] & ~space[:-1]
        opens[bounds[bounds < len(data)]] = True
        start = np.flatnonzero(opens)
        return start, np.append(start[1:], len(data))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode all documents with a SentencePiece model and decode them again.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, ``ids`` (little-endian
    unsigned 32-bit, with begin and end ids), ``ends`` (per id, the byte of the UTF-8 source text
    where it ends; it begins where the one before ends) and ``decoded``. A null text counts as
    empty and gives the begin and end ids alone. Rows are independent: repeated rows are repeated.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(model_file, "rb") as f:
            codec = PieceCodec(f.read())
        for batch in batches:
            for part in slices(batch.column(1), SLICE_BYTES // 2):
                raw = part.data.tobytes()
                cuts = part.offsets.tolist()
                rows = list(codec.encode([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
                ids, ends, texts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.last - part.first).cast(pa.int64()),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                        pa.array([x.tobytes() for x in ends], pa.binary()),
                        pa.array([t.decode(errors="replace") for t in texts], pa.string()),
                    ],
                    ["doc_id", "ids", "ends", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)


def encoded_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the documents table; token count and digests of ids and decoded text per document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_documents(docs, f"{folder}/piece_bpe_32k.model").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
        F.crc32("ends").alias("ends_crc32"),
    )
