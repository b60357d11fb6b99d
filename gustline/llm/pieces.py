"""N-best segmentation into the pieces of a SentencePiece model, and decoding.

A lattice holds every way to split a text into vocabulary pieces. A forward Viterbi pass gives the best score up to each
position. Going backward from the end, that score is the exact remainder of each partial path, so A* search pops whole
segmentations in order of score and expands little else. No piece reaches over a space, so each distinct word has its
lattice solved once, and the best segmentations of a whole text combine those of its words.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gustline.llm.words import row_groups, text_bytes

SPACE = "▁"
#: Cost of a byte piece, above that of any vocabulary piece.
BYTE_COST = 20.0
#: Words up to this length are solved together, so many at a time.
SHORT, TOGETHER = 64, 4096


def utf8_sizes(letters: np.ndarray) -> np.ndarray:
    return 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)


def layers(depth: np.ndarray, node: np.ndarray, other: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges by the depth of their node, and where in each layer the edges of a next node begin."""
    n = int(max(node.max(), other.max())) + 1
    order = np.argsort((depth * n + node) * n + other)
    parts = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    return [(edges, np.flatnonzero(np.diff(node[edges], prepend=-1))) for edges in parts]


class PieceModel:
    """Pieces with their log-probabilities, and words already segmented.

    A model built by merging stores ranks instead of probabilities; its pieces are weighted by Zipf's law of the rank.
    """

    def __init__(self, path: str, best: int, most_words: int = 300_000):
        model = SentencePieceProcessor(model_file=path)
        self.best, self.most_words, self.scores, self.names = best, most_words, {}, []
        ranked = min(model.get_score(i) for i in range(model.get_piece_size()) if model.get_score(i) > -1e8) < -1000
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for i in range(model.get_piece_size()):
            name, score = model.id_to_piece(i), model.get_score(i)
            special = model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
            self.names.append(b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode())
            if not special and SPACE not in name[1:] and not model.is_unused(i):
                self.scores[name] = (-float(np.log1p(-score)) if ranked else score, i)
        #: Every start of a piece, with the piece itself where there is one: a search ends where no piece goes on.
        self.starts = {name[:k]: None for name in self.scores for k in range(1, len(name))} | self.scores
        number = {"": 0} | {name: k for k, name in enumerate(self.starts, 1)}
        steps = np.array([(number[name[:-1]] << 21) + ord(name[-1]) for name in self.starts], np.int64)
        order = np.argsort(steps)
        #: The same starts as arrays: sorted steps (start, next letter), where each leads, and the piece there or -1.
        self.steps, self.leads = steps[order], order + 1
        self.piece = np.array([-1, *[x[1] if x else -1 for x in self.starts.values()]])
        self.value = np.array([0.0, *[x[0] if x else 0.0 for x in self.starts.values()]])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.solved: list[tuple[str, float, float, tuple[int, ...]]] = []
        self.ways: dict[int, list[tuple[float, tuple[int, ...]]]] = {}

    def lattice(self, text: str) -> tuple[list[tuple[int, int, float, tuple[int, ...]]], list[float], list[int]]:
        """All edges (start, end, score, ids) by start, the best score up to each position, and its last edge."""
        n, starts = len(text), self.starts
        edges, forward, last = [], [0.0] + [-np.inf] * n, [0] * (n + 1)
        for start in range(n):
            base, alone = forward[start], True
            for end in range(start + 1, n + 1 if not start or text[start] != SPACE else 0):
                found = starts.get(text[start:end], 0)
                if found == 0:
                    break
                if found:
                    alone = alone and end > start + 1
                    if base + found[0] > forward[end]:
                        forward[end], last[end] = base + found[0], len(edges)
                    edges.append((start, end, found[0], (found[1],)))
            if alone:
                raw = text[start].encode()
                score = -BYTE_COST * len(raw)
                if base + score > forward[start + 1]:
                    forward[start + 1], last[start + 1] = base + score, len(edges)
                edges.append((start, start + 1, score, tuple(self.bytes[b] for b in raw)))
        return edges, forward, last

    def solve(self, word: str) -> tuple[str, float, float, tuple[int, ...]]:
        """The word, its best score, how much the second best loses, and the best ids.

        A second segmentation has an edge that the best one lacks, so the best path through such an edge is the second.
        """
        edges, forward, last = self.lattice(SPACE + word)
        at, path, parts = len(word) + 1, set(), []
        backward = [-np.inf] * at + [0.0]
        while at:
            path.add(last[at])
            at, _, _, piece = edges[last[at]]
            parts.append(piece)
        second = -np.inf
        for k in range(len(edges) - 1, -1, -1):
            start, end, score, _ = edges[k]
            score += backward[end]
            if score > backward[start]:
                backward[start] = score
            if k not in path and forward[start] + score > second:
                second = forward[start] + score
        return word, forward[-1], forward[-1] - second, tuple(i for piece in reversed(parts) for i in piece)

    def edges_of(self, letters: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Edges (start, end, score, id) of the lattices of many words; a letter without a piece has id -1."""
        at = np.flatnonzero((letters != ord(SPACE)) | (np.arange(len(letters)) == begins))
        state, size, found, alone = np.zeros(len(at), np.int64), 0, [], np.ones(len(letters), bool)
        while len(at):
            inside = at + size < ends[at]
            at, state = at[inside], state[inside]
            step = (state << 21) + letters[at + size]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[place] == step
            at, state, size = at[known], self.leads[place[known]], size + 1
            whole = self.piece[state] >= 0
            found.append((at[whole], at[whole] + size, self.value[state[whole]], self.piece[state[whole]]))
            if size == 1:
                alone[at[whole]] = False
        raw = np.flatnonzero(alone)
        found.append((raw, raw + 1, -BYTE_COST * utf8_sizes(letters[raw]), np.full(len(raw), -1)))
        return tuple(np.concatenate(c) for c in zip(*found))

    def solve_together(self, words: list[str]) -> list[tuple[str, float, float, tuple[int, ...]]]:
        """What `solve` gives for each word: all lattices advance by one letter at a time."""
        text = "".join(SPACE + w for w in words)
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(w) + 1 for w in words])
        word, stop = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
        begins = (stop - sizes)[word]
        start, end, score, piece = self.edges_of(letters, begins, stop[word])
        own = word[start]
        first, last = start + own, end + own  # nodes: a word has one more than letters
        origin = begins[start] + own
        forward, backward = np.zeros(len(letters) + len(words)), np.zeros(len(letters) + len(words))
        into = np.zeros(len(forward), np.int64)
        for edges, nodes in layers(last - origin, last, first):
            value = forward[first[edges]] + score[edges]
            top = np.maximum.reduceat(value, nodes)
            forward[last[edges[nodes]]] = top
            best = edges[value == np.repeat(top, np.diff(nodes, append=len(edges)))][::-1]
            into[last[best]] = best
        for edges, nodes in reversed(layers(first - origin, first, last)):
            backward[first[edges[nodes]]] = np.maximum.reduceat(score[edges] + backward[last[edges]], nodes)

        path, edge = np.zeros(len(start), bool), into[stop + np.arange(len(words))]
        while len(edge):
            path[edge] = True
            edge = into[first[edge[first[edge] > origin[edge]]]]
        second = np.full(len(words), -np.inf)
        np.maximum.at(second, own[~path], forward[first[~path]] + (score[~path] + backward[last[~path]]))
        chosen = np.flatnonzero(path)
        chosen = chosen[np.argsort(start[chosen])]
        raw = piece[chosen] < 0
        width = np.where(raw, utf8_sizes(letters[start[chosen]]), 1)
        ids = np.repeat(piece[chosen], width)
        ids[ids < 0] = np.array(self.bytes)[np.frombuffer("".join(text[i] for i in start[chosen[raw]].tolist()).encode(), np.uint8)]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(own[chosen], width, len(words)).astype(np.int64))]).tolist()
        top, ids = forward[stop + np.arange(len(words))], ids.tolist()
        return [(w, t, g, tuple(ids[a:b])) for w, t, g, a, b in zip(words, top.tolist(), (top - second).tolist(), bounds[:-1], bounds[1:])]

    def learn(self, words: list[str]) -> None:
        """Solve the words not met before; a very long one by itself."""
        fresh = [w for w in words if w not in self.known]
        short = [w for w in fresh if len(w) <= SHORT]
        for low in range(0, len(short), TOGETHER):
            self.solved += self.solve_together(short[low : low + TOGETHER])
        self.solved += [self.solve(w) for w in fresh if len(w) > SHORT]
        self.known.update((self.solved[k][0], k) for k in range(len(self.known), len(self.solved)))

    def segment(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The `best` segmentations of a space mark and `word` as (score, ids), best first.

        A partial path is a chain of links (ids, rest of the path), so paths share what they have in common. The n-th path
        that leaves a position is its n-th best, so none after the first `best` can be part of a result.
        """
        _, score, _, first = self.solve(word)
        edges, forward, _ = self.lattice(SPACE + word)
        ending: list[list[tuple[int, int, float, tuple[int, ...]]]] = [[] for _ in forward]
        for edge in edges:
            ending[edge[1]].append(edge)
        left, order = [self.best] * len(forward), count()
        heap: list[tuple[float, int, int, float, tuple | None]] = [(-forward[-1], len(word) + 1, next(order), 0.0, None)]
        done: list[tuple[float, tuple[int, ...]]] = []
        while heap and len(done) < self.best:
            _, at, _, behind, path = heapq.heappop(heap)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                done.append((behind, tuple(ids)))
            elif left[at]:
                left[at] -= 1
                for start, _, own, piece in ending[at]:
                    heapq.heappush(heap, (-(forward[start] + own + behind), start, next(order), behind + own, (piece, path)))
        return [(score, first), *[x for x in done if x[1] != first]][: self.best]

    def ways_of(self, code: int) -> list[tuple[float, tuple[int, ...]]]:
        if code not in self.ways:
            self.ways[code] = self.segment(self.solved[code][0])
        return self.ways[code]

    def encode(self, texts: pa.Array) -> Iterator[tuple[list[np.ndarray], list[list[tuple[float, list[tuple[int, int]]]]]]]:
        """For runs of texts: the ids of the best segmentation of each, and its `best` segmentations by score.

        A segmentation is (score, changes), a change being (word, which of the word's segmentations it takes).
        """
        _, offsets = text_bytes(texts)
        for low, high in row_groups(offsets):
            part = pc.fill_null(texts.slice(low, high - low).cast(pa.large_string()), "")
            split = pc.split_pattern(part, " ")
            words = split.flatten().dictionary_encode()
            names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(self.known) + len(names) > self.most_words:
                self.forget()
            self.learn(names)
            place = [self.known[w] for w in names]
            own = [self.solved[k] for k in place]
            ids = np.fromiter((i for w in own for i in w[3]), np.uint32)
            sizes = np.array([len(w[3]) for w in own])
            begin = np.cumsum(sizes) - sizes
            top, gap = np.array([w[1] for w in own]), np.array([w[2] for w in own])
            codes = words.indices.to_numpy()
            counts = pc.list_value_length(split).to_numpy() * (pc.binary_length(part).to_numpy() > 0)
            at, best, ranked = 0, [], []
            for n, empty in zip(counts.tolist(), (counts == 0).tolist()):
                mine = codes[at : at + n]
                at += n + empty
                length = sizes[mine]
                best.append(ids[np.arange(length.sum()) + np.repeat(begin[mine] - np.cumsum(length) + length, length)])
                ranked.append(self._ranked(mine, place, float(top[mine].sum()), gap[mine]))
            yield best, ranked

    def _ranked(self, codes: np.ndarray, place: list[int], total: float, gap: np.ndarray) -> list[tuple[float, list[tuple[int, int]]]]:
        """Only the words with the smallest gaps to their second best can change in the `best` of a whole text."""
        few = np.sort(np.argsort(gap, kind="stable")[: self.best - 1]) if len(gap) <= 64 else np.sort(np.argpartition(gap, self.best - 1)[: self.best - 1])
        choices = [self.ways_of(place[codes[w]]) for w in few.tolist()]
        ways = []
        for picks in product(*[range(len(c)) for c in choices]):
            loss = sum(c[0][0] - c[p][0] for c, p in zip(choices, picks))
            ways.append((loss, [(int(w), p) for w, p in zip(few, picks) if p]))
        return [(total - loss, changes) for loss, changes in sorted(ways)[: self.best]]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation, without the space that encoding puts first."""
        return b"".join(map(self.names.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def worker_model(path: str, best: int) -> PieceModel:
    """One model for all tasks of a Python worker."""
    return PieceModel(path, best)


def segment_texts(docs: DataFrame, model: str, best: int = 4) -> DataFrame:
    """(doc_id, ids, decoded, segmentations) for every whole text.

    `ids` are the pieces of the best segmentation as little-endian unsigned 32-bit integers, `decoded` the text they give
    back, and `segmentations` the `best` ones by score, each with the words where it differs from the first. Null and
    empty texts have no pieces and one segmentation of score 0.
    """
    change = pa.struct([("word", pa.int32()), ("choice", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string()), ("segmentations", pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = worker_model(model, best)
        for batch in batches:
            at = 0
            for ids, ranked in pieces.encode(batch.column(1)):
                rows = [[{"score": s, "changes": [{"word": w, "choice": c} for w, c in changes]} for s, changes in r] for r in ranked]
                columns = [batch.column(0).slice(at, len(ids)), [i.astype("<u4").tobytes() for i in ids], [pieces.decode(i) for i in ids], rows]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
                at += len(ids)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary, decoded string, segmentations array<struct<score:double,changes:array<struct<word:int,choice:int>>>>")


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """The four best segmentations of every document, a checksum of the first one's ids, and one of the text it decodes to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = segment_texts(docs, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"), "segmentations")
