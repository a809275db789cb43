"""Sampled SentencePiece segmentations that decode to the text they came from."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabkit.llm.store import unused
from tabkit.sources.tables import read_table

SPACE, OWN_MARK = ord("▁"), 0x110000  # a space in the model's spelling; the text's own such marks, which no piece spells
END_OF_LINE = ord("\n")
UNKNOWN = -20.0
CHUNK = 400_000  # characters encoded side by side
LONG = 1_000  # characters of a word that is walked by itself
BLOCK = 50_000  # characters of a long word whose pieces are listed at once


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _starts(same: np.ndarray) -> np.ndarray:
    """Where a new value begins in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]])) if len(same) else np.empty(0, dtype=np.int64)


def _draw(numbers: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each of ``numbers``."""
    return (_mix(numbers) >> np.uint64(11)).astype(float) / 2**53


def _parts(text: str) -> Iterator[tuple[int, str]]:
    """``text`` in parts of at most ``CHUNK`` characters that begin where a word does, each with its place; a longer word is one part."""
    begin = 0
    while len(text) - begin > CHUNK:
        line = text.rfind("\n", begin + 1, begin + CHUNK)
        space = text.rfind(" ", begin + 1, begin + CHUNK)
        if space > 0:  # the first of several spaces
            space = begin + len(text[begin:space].rstrip(" "))
        end = max(line, space)
        if end <= begin:
            later = [at for at in (text.find(" ", begin + CHUNK), text.find("\n", begin + CHUNK)) if at > 0]
            end = min(later, default=len(text))
        yield begin, text[begin:end]
        begin = end
    if begin < len(text):
        yield begin, text[begin:]


class PieceSampler:
    """Draws segmentations of texts in proportion to the probability of their pieces.

    ``pieces`` are the vocabulary in id order and ``scores`` their logarithmic
    probabilities.  No piece has a space after another character, so a text's
    lattice falls apart before each word.  Forward sums are taken once for each
    distinct word of a batch, for all words side by side; each occurrence then
    draws its own way back.
    """

    def __init__(self, pieces: list[str], scores: list[float]) -> None:
        self.scores = np.array(scores)
        spelled = {p: i for i, p in enumerate(pieces) if i > 2 and not re.fullmatch("<0x[0-9A-F]{2}>", p)}
        self.bytes = np.array([pieces.index(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        self.raw = [p.replace(chr(SPACE), " ").encode() for p in pieces]
        for b, i in enumerate(self.bytes):
            self.raw[i] = bytes([b])
        # by length: hashes of all beginnings of pieces, and the piece that ends there, or -1
        self.beginnings = []
        for length in range(1, max(map(len, spelled)) + 1):
            texts = sorted({p[:length] for p in spelled if len(p) >= length})
            codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).reshape(-1, length)
            hashes = np.zeros(len(texts), dtype=np.uint64)
            for column in codes.T:
                hashes = _mix(hashes + column)
            order = np.argsort(hashes)
            self.beginnings.append((hashes[order], np.array([spelled.get(t, -1) for t in texts])[order]))

    def _edges(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in the words ``codes``: first and last character, and id, or -1 for a character that no piece spells."""
        at, hashes = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64)
        firsts, lasts, ids = [], [], []
        for length, (known, pieces) in enumerate(self.beginnings, 1):
            inside = at + length <= ends[at]
            at, hashes = at[inside], hashes[inside]
            hashes = _mix(hashes + codes[at + length - 1])
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found = known[place] == hashes
            piece = np.where(found, pieces[place], -1)
            whole = piece >= 0 if length > 1 else np.ones(len(at), dtype=bool)
            firsts.append(at[whole])
            lasts.append(at[whole] + length - 1)
            ids.append(piece[whole])
            at, hashes = at[found], hashes[found]
        return np.concatenate(firsts), np.concatenate(lasts), np.concatenate(ids)

    def _choices(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each character: where its list of pieces that end there begins; their first characters, ids and running shares."""
        first, last, piece = self._edges(codes, ends)
        depth = last - starts[last]
        order = np.argsort(last, kind="stable")  # a few sorted runs
        order = order[np.argsort(depth[order].astype(np.min_scalar_type(depth.max())), kind="stable")]
        first, last, piece, depth = first[order], last[order], piece[order], depth[order]
        value = np.where(piece >= 0, self.scores[piece], UNKNOWN)
        sums, opening = np.zeros(len(codes) + 1), first == starts[last]
        bounds = np.append(_starts(depth), len(depth))
        for a, b in zip(bounds[:-1], bounds[1:]):
            value[a:b] += np.where(opening[a:b], 0.0, sums[first[a:b] - 1])
            groups = _starts(last[a:b])
            top = np.maximum.reduceat(value[a:b], groups)
            sizes = np.diff(np.append(groups, b - a))
            value[a:b] = np.exp(value[a:b] - np.repeat(top, sizes))
            total = np.add.reduceat(value[a:b], groups)
            sums[last[a:b][groups]] = top + np.log(total)
            value[a:b] /= np.repeat(total, sizes)
        groups = _starts(last)
        sizes = np.diff(np.append(groups, len(last)))
        reached = np.cumsum(value)
        shares = reached - np.repeat(reached[groups] - value[groups], sizes)
        shares[groups + sizes - 1] = 2.0  # the last choice takes what rounding leaves
        begins = np.zeros(len(codes), dtype=np.int64)
        begins[last[groups]] = groups
        return begins, first, piece, shares

    def encode(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """One segmentation of each text, the same for the same text and seed, whatever stands beside it.

        A leading space is added to each text that isn't empty, as the model expects.
        Memory follows ``CHUNK``, not the texts: long ones are cut before words,
        where their lattice falls apart anyway.
        """
        mixed = _mix(seeds.astype(np.int64).view(np.uint64))
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        group: list[tuple[int, str, int]] = []  # text, part and its place in the text
        held = 0

        def flush() -> None:
            if group:
                numbers, strings, places = zip(*group)
                bases = mixed[list(numbers)] + np.array(places, dtype=np.uint64)
                for number, ids in zip(numbers, self._encode(list(strings), bases)):
                    parts[number].append(ids)
                group.clear()

        for number, text in enumerate(texts):
            for place, part in _parts(" " + text if text else ""):
                if held + len(part) > CHUNK:
                    flush()
                    held = 0
                group.append((number, part, place))
                held += len(part)
        flush()
        return [p[0] if len(p) == 1 else np.concatenate([np.empty(0, dtype=np.int32), *p]) for p in parts]

    def _long_word(self, codes: np.ndarray, base: np.uint64) -> np.ndarray:
        """The sampled pieces of one long word, each at its first character; -2 elsewhere.

        Keeps one forward sum a character, and lists the pieces block by block, once on each way.
        """
        sums = np.zeros(len(codes) + 1)
        longest = len(self.beginnings)
        blocks = [(a, min(a + BLOCK, len(codes))) for a in range(0, len(codes), BLOCK)]

        def ending_in(a: int, b: int) -> tuple[list, list, list, list]:
            low = max(a - longest + 1, 0)
            first, last, piece = self._edges(codes[low:b], np.full(b - low, b - low))
            here = last >= a - low
            first, last, piece = first[here], last[here], piece[here]
            order = np.lexsort((first, last))
            bounds = np.searchsorted(last[order], np.arange(a - low, b - low + 1))
            score = np.where(piece >= 0, self.scores[piece], UNKNOWN)[order]
            return bounds.tolist(), (first[order] + low).tolist(), piece[order].tolist(), score.tolist()

        for a, b in blocks:
            bounds, first, _, score = ending_in(a, b)
            low = max(a - longest, 0)
            near = sums[low : a + 1].tolist()  # sums of all characters before place low + i
            for i in range(b - a):
                values = [score[e] + near[first[e] - low] for e in range(bounds[i], bounds[i + 1])]
                top = max(values)
                near.append(top + math.log(sum(math.exp(v - top) for v in values)))
            sums[a + 1 : b + 1] = near[a + 1 - low :]
        chosen = np.full(len(codes), -2, dtype=np.int32)
        at = len(codes)  # pieces from here on are drawn
        for a, b in reversed(blocks):
            bounds, first, piece, score = ending_in(a, b)
            draws = _draw(base + np.arange(a, b, dtype=np.uint64)).tolist()
            low = max(a - longest, 0)
            near = sums[low : b + 1].tolist()
            while at > a:
                edge, end = bounds[at - 1 - a], bounds[at - a]
                draw = draws[at - 1 - a]
                while edge < end - 1:
                    draw -= math.exp(score[edge] + near[first[edge] - low] - near[at - low])
                    if draw < 0:
                        break
                    edge += 1
                at = first[edge]
                chosen[at] = piece[edge]
        return chosen

    def _encode(self, texts: list[str], bases: np.ndarray) -> list[np.ndarray]:
        """Pieces of each part of a text; ``bases`` number the draws of its first characters."""
        lengths = np.array([len(t) for t in texts])
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
        codes[codes == SPACE] = OWN_MARK
        codes[codes == 32] = SPACE
        text_starts = np.cumsum(lengths) - lengths
        if len(texts) == 1 and len(codes) > CHUNK:  # one word
            return self._spell(codes, self._long_word(codes, bases[0]), text_starts)

        space, line = codes == SPACE, codes == END_OF_LINE
        opens = line.copy()
        opens[1:] |= line[:-1] | (space[1:] & ~space[:-1])
        opens[text_starts] = True
        starts = np.flatnonzero(opens)
        sizes = np.diff(np.append(starts, len(codes)))
        offset = np.arange(len(codes)) - np.repeat(starts, sizes)
        hashes = np.add.reduceat(_mix(codes + (offset.astype(np.uint64) << np.uint64(24))), starts)
        bases = np.repeat(bases - text_starts.astype(np.uint64), lengths)
        chosen = np.full(len(codes), -2, dtype=np.int32)
        short = sizes <= LONG
        for start, size in zip(starts[~short].tolist(), sizes[~short].tolist()):
            chosen[start : start + size] = self._long_word(codes[start : start + size], bases[start] + np.uint64(start))
        starts, sizes, hashes = starts[short], sizes[short], hashes[short]
        if not len(starts):
            return self._spell(codes, chosen, text_starts)
        _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)

        word_sizes = sizes[sample]
        word_starts = np.cumsum(word_sizes) - word_sizes
        own_start = np.repeat(word_starts, word_sizes)
        word_codes = codes[np.repeat(starts[sample], word_sizes) + np.arange(word_sizes.sum()) - own_start]
        begins, first, piece, shares = self._choices(word_codes, own_start, np.repeat(word_starts + word_sizes, word_sizes))

        draws = _draw(bases + np.arange(len(codes), dtype=np.uint64))
        shift = starts - word_starts[word]  # from a place in the distinct words to the place in the texts
        last, low = word_starts[word] + sizes - 1, word_starts[word]
        while len(last):
            edge, draw = begins[last], draws[last + shift]
            late = np.flatnonzero(draw >= shares[edge])
            while len(late):
                edge[late] += 1
                late = late[draw[late] >= shares[edge[late]]]
            begin = first[edge]
            chosen[begin + shift] = piece[edge]
            more = begin > low
            last, low, shift = begin[more] - 1, low[more], shift[more]
        return self._spell(codes, chosen, text_starts)

    def _spell(self, codes: np.ndarray, chosen: np.ndarray, text_starts: np.ndarray) -> list[np.ndarray]:
        """The pieces ``chosen`` at their first characters, part by part; bytes for characters that no piece spells."""
        used = np.flatnonzero(chosen > -2)
        ids, counts = chosen[used], np.ones(len(used), dtype=np.int64)
        unknown = np.flatnonzero(ids == -1)
        if len(unknown):
            characters = codes[used[unknown]]
            characters[characters == OWN_MARK] = SPACE
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in characters.tolist()]
            counts[unknown] = list(map(len, spelled))
            ids = np.repeat(ids, counts)
            ids[ids == -1] = self.bytes[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        before = np.concatenate([[0], np.cumsum(counts)])
        bounds = before[np.searchsorted(used, np.append(text_starts, len(codes)))]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.raw.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def load_pieces(path: str) -> tuple[list[str], list[float]]:
    """Pieces and logarithmic probabilities of a SentencePiece model.

    Merge models score a piece by minus its rank; its probability is then taken
    as inverse to the rank, as word frequencies are.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(size)])
    usual = scores[scores > -1e8]
    if usual.min() < -1000:
        weight = np.where(scores > -1e8, 1 / (2 - np.minimum(scores, 0)), 1e-12)
        scores = np.log(weight / weight.sum())
    return [model.id_to_piece(i) for i in range(size)], scores.tolist()


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) plus ``pieces``, ``n_pieces`` and ``lossless``.

    ``pieces`` are the ids of one segmentation, drawn with the row's doc_id as
    seed: reruns and repeated rows agree.  ``lossless`` says that they decode to
    the text.  An empty text has no pieces; for a missing text ``pieces`` is
    missing too.  Other columns stay; those with the three names are replaced.
    The driver alone reads the model file.  A task hands on its results a few
    texts at a time.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))  # one vocabulary, of fixed size
    added = StructType.fromDDL("pieces array<int>, n_pieces int, lossless boolean")
    kept = [field for field in docs.schema if field.name not in added.names]
    names = [field.name for field in kept]
    seed = unused(docs, "seed")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(*model.value)
        for batch in batches:
            sizes = batch.column("text").fill_null("").to_pandas().str.len().to_numpy()
            group = np.cumsum(sizes) // CHUNK
            bounds = [*_starts(group).tolist(), len(group)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                part = batch.slice(a, b - a)
                texts = part.column("text").to_pylist()
                pieces = sampler.encode([t or "" for t in texts], part.column(seed).to_numpy())
                results = [
                    pa.array([None if t is None else p for p, t in zip(pieces, texts)], pa.list_(pa.int32())),
                    pa.array([len(p) for p in pieces], pa.int32()),
                    pa.array([sampler.decode(p) == (t or "") for p, t in zip(pieces, texts)]),
                ]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *results], names=[*names, *added.names])

    return docs.select(*names, F.xxhash64("doc_id").alias(seed)).mapInArrow(encoded, StructType([*kept, *added]))


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, default_model()).select("doc_id", "n_pieces", "lossless", "pieces")
