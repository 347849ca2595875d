"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word of a text in both directions and gives every byte
position a probability per language. A document's probabilities are the mean over
its positions. Words repeat, so a task runs the network once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtvalue.llm.segments import SLICE_BYTES, WordMemo, slices

UNDETERMINED = "und"
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double"

#: Longer words are read in parts of this many bytes.
PART_BYTES = 24


def has_letter(word: str) -> bool:
    """Whether a word has a letter of any script; signs such as fractions are none."""
    return any(map(str.isalpha, word))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def padded(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes by position and part, zero-padded, and each part's length."""
    length = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    codes = np.zeros((int(length.max()), len(parts)), dtype=np.int64)
    inside = np.arange(len(codes))[:, None] < length
    codes.T[inside.T] = np.frombuffer(b"".join(parts), dtype=np.uint8)
    return codes, length


def turned(steps: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each part's positions in reverse order; the padding stays behind."""
    at = length - 1 - np.arange(len(steps))[:, None]
    at = np.where(at < 0, np.arange(len(steps))[:, None], at)
    return steps[at, np.arange(len(length))]


class Direction:
    """One gated recurrent layer: update gate z, reset gate r, candidate state n."""

    def __init__(self, rng: np.random.Generator, size: int):
        self.size = size
        self.inputs = rng.normal(0, 0.3, (256, 3 * size)).astype(np.float32)
        self.recurrent = rng.normal(0, size**-0.5, (size, 3 * size)).astype(np.float32)

    def run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States by position; ``keep`` gets what the way back needs."""
        h = np.zeros((codes.shape[1], self.size), dtype=np.float32)
        states = np.empty((*codes.shape, self.size), dtype=np.float32)
        k = self.size
        for t, column in enumerate(codes):
            given, past = self.inputs[column], h @ self.recurrent
            gates = sigmoid(given[:, : 2 * k] + past[:, : 2 * k])
            z, r = gates[:, :k], gates[:, k:]
            n = np.tanh(given[:, 2 * k :] + r * past[:, 2 * k :])
            if keep is not None:
                keep.append((h, z, r, n, past[:, 2 * k :]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def back(self, codes: np.ndarray, keep: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of inputs and recurrent weights, given the loss's slope at every state."""
        later = np.zeros_like(slope[0])
        by_input = np.empty((*codes.shape, 3 * self.size), dtype=np.float32)
        recurrent = np.zeros_like(self.recurrent)
        for t in range(len(codes) - 1, -1, -1):
            h, z, r, n, past = keep[t]
            d = slope[t] + later
            dn = d * (1 - z) * (1 - n * n)
            dz = d * (h - n) * z * (1 - z)
            dr = dn * past * r * (1 - r)
            by_input[t] = np.hstack([dz, dr, dn])
            through = np.hstack([dz, dr, dn * r])
            recurrent += h.T @ through
            later = d * z + through @ self.recurrent.T
        chosen = np.zeros((codes.size, 256), dtype=np.float32)
        chosen[np.arange(codes.size), codes.ravel()] = 1
        return chosen.T @ by_input.reshape(codes.size, -1), recurrent


class ByteTagger:
    """The network: both directions and a softmax over the languages at every position."""

    def __init__(self, languages: list[str], size: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(rng, size), Direction(rng, size)
        self.out = rng.normal(0, 0.1, (2 * size, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.forward.inputs, self.forward.recurrent, self.backward.inputs, self.backward.recurrent, self.out, self.bias]

    def _label(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def probabilities(self, codes: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Probability per position, part and language; zero in the padding."""
        ahead = self.forward.run(codes)
        behind = turned(self.backward.run(turned(codes, length)), length)
        found = self._label(np.concatenate([ahead, behind], axis=2))
        return found * (np.arange(len(codes))[:, None] < length)[:, :, None]

    def gradients(self, codes: np.ndarray, length: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over positions, and its gradient by backpropagation through time."""
        mirrored, kept, kept_back = turned(codes, length), [], []
        ahead = self.forward.run(codes, kept)
        behind = turned(self.backward.run(mirrored, kept_back), length)
        states = np.concatenate([ahead, behind], axis=2)
        found = self._label(states)
        inside = np.arange(len(codes))[:, None] < length
        share = (inside / inside.sum()).astype(np.float32)
        loss = -(np.log(found[:, np.arange(len(label)), label] + 1e-9) * share).sum()
        found[:, np.arange(len(label)), label] -= 1
        found *= share[:, :, None]
        slope = found @ self.out.T
        size = self.forward.size
        first = self.forward.back(codes, kept, slope[:, :, :size])
        second = self.backward.back(mirrored, kept_back, turned(slope[:, :, size:], length))
        flat = found.reshape(-1, found.shape[2])
        return float(loss), [*first, *second, states.reshape(len(flat), -1).T @ flat, flat.sum(axis=0)]

    def fit(self, parts: list[bytes], labels: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.01) -> None:
        """Adam over batches of parts of similar length."""
        rng = np.random.default_rng(11)
        order = np.argsort([len(p) for p in parts], kind="stable")
        mean = [np.zeros_like(w) for w in self.weights()]
        square = [np.zeros_like(w) for w in self.weights()]
        for step in range(1, steps + 1):
            at = int(rng.integers(0, max(1, len(parts) - batch)))
            chosen = order[at : at + batch]
            _, slopes = self.gradients(*padded([parts[i] for i in chosen]), labels[chosen])
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            for w, g, m, s in zip(self.weights(), slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def word_votes(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per word the sum of its positions' probabilities; nothing for words without a letter."""
        spoken = np.array([has_letter(w.decode(errors="ignore")) for w in words], dtype=bool)
        parts = [(k, w[i : i + PART_BYTES]) for k, w in enumerate(words) if spoken[k] for i in range(0, len(w), PART_BYTES)]
        parts.sort(key=lambda p: len(p[1]))
        votes = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        for i in range(0, len(parts), 2048):
            owner, chunk = zip(*parts[i : i + 2048], strict=True)
            np.add.at(votes, np.array(owner), self.probabilities(*padded(list(chunk))).sum(axis=0))
        return spoken * len(self.languages), votes[spoken].ravel()


@dataclass
class SampleSize:
    """Bounds of the labelled sample that the network learns from."""

    documents: int = 300
    words: int = 60


def train(docs: DataFrame, size: SampleSize | None = None) -> ByteTagger | None:
    """Fit the network on a bounded sample: so many documents of each language, and words of each.

    ``docs`` has doc_id, text and lang; rows without text or lang aren't used. The documents are
    those with the smallest hash of doc_id, the words are drawn from the whole text. None if no
    row can be used.
    """
    size = size or SampleSize()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("lang") != UNDETERMINED))
    chosen = usable.select("doc_id", "lang")
    # A common language is ranked in 64 groups first, so its last window gets a bounded number of rows.
    for keys in (["lang", F.pmod(F.hash("doc_id"), F.lit(64))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        chosen = chosen.withColumn("_n", place).where(F.col("_n") <= size.documents).drop("_n")
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]
    words = F.slice(F.shuffle(F.split("text", r"\s+"), seed=5), 1, size.words)
    rows = usable.where(F.col("doc_id").isin(ids)).select("doc_id", "lang", words.alias("words")).collect() if ids else []
    languages = sorted({r.lang for r in rows})
    parts, labels = [], []
    for r in sorted(rows, key=lambda r: r.doc_id):
        for word in r.words:
            if has_letter(word):
                parts.append(word.encode()[:PART_BYTES])
                labels.append(languages.index(r.lang))
    if not parts:
        return None
    model = ByteTagger(languages)
    model.fit(parts, np.array(labels))
    return model


def identify(docs: DataFrame, model: ByteTagger | None) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, lang_pred and score, the
    mean probability of that language over the text's positions. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if there is no model. Equal probabilities
    go to the first language in alphabetical order; repeated rows are repeated.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(model.languages if model else []), UNDETERMINED], dtype=object)
        memo = WordMemo(model.word_votes, most=500_000) if model else None
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            score = np.zeros(batch.num_rows)
            # Each word takes a number per language, so slices are shorter than elsewhere.
            for part in slices(batch.column(1), SLICE_BYTES // 4):
                start, end, first = part.words()
                if memo is None or not len(start):
                    continue
                at, length = memo.find(part.data, start, end)
                spoken = np.flatnonzero(length)
                votes = memo.flat[at[spoken, None] + np.arange(len(names) - 1)].astype(np.float64)
                total = np.concatenate([np.zeros((1, len(names) - 1)), np.cumsum(votes, axis=0)])
                bounds = np.searchsorted(spoken, first)
                own = total[bounds[1:]] - total[bounds[:-1]]
                heard = np.flatnonzero(bounds[1:] > bounds[:-1])
                best[part.first + heard] = own[heard].argmax(axis=1)
                score[part.first + heard] = own[heard].max(axis=1) / own[heard].sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, PREDICTION_SCHEMA)


def held_out(remainder: int = 1, parts: int = 3) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
