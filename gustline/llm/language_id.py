"""Language identification by cross-parsing entropy.

For every language a suffix automaton of the usual words of all its labelled texts is built. A new text is parsed greedily into the longest
phrases that occur in that text; the language that needs the fewest phrases, weighted by what a phrase costs to point
at, explains the text best. All languages share one transition table, and a batch of texts is parsed block by block
in step, so a step costs a few array operations for thousands of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.storage import in_fold, limit_batches
from gustline.llm.words import row_groups, text_bytes

UNDETERMINED = "und"
BLOCK = 256
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]{{1,2}}|[^\s{UNSPACED}]{{1,24}}"


@dataclass
class LanguageModel:
    """Languages with their automata in one table: `edges` are (state, symbol class, next state)."""

    languages: list[str]
    classes: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    n_states: int
    phrase_bits: np.ndarray

    def table(self) -> np.ndarray:
        """Next row offset by row offset and class; a negative entry ends a phrase and starts the next with that symbol."""
        width = int(self.classes.max()) + 1
        table = np.empty((self.n_states, width), np.int32)
        bounds = [*self.roots, self.n_states]
        state, symbol, target = self.edges
        for root, end in zip(bounds[:-1], bounds[1:]):
            fresh = np.full(width, root, np.int64)
            own = state == root
            fresh[symbol[own]] = target[own]
            table[root:end] = -(fresh * width) - 1
        table[state, symbol] = target * width
        table[:, 0] = np.arange(self.n_states) * width
        return table.ravel()


def suffix_automaton(symbols: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that follows exactly the substrings of `symbols`; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = twin
                    at = link[at]
        last = new
    return moves


def build_model(samples: dict[str, str]) -> LanguageModel:
    """A model from text per language. Case of ASCII letters is ignored and other ASCII signs count as one."""
    coded = {k: np.frombuffer(v.encode(), np.uint8) for k, v in sorted(samples.items())}
    classes = np.ones(256, np.int64)
    classes[np.arange(65, 91)] = classes[np.arange(97, 123)] = np.arange(2, 28)
    foreign = np.unique(np.concatenate([x[x > 127] for x in coded.values()])) if coded else np.zeros(0, int)
    classes[128:] = 28
    classes[foreign] = 29 + np.arange(len(foreign))
    edges, roots, n = [], [], 0
    for x in coded.values():
        moves = suffix_automaton(classes[x])
        roots.append(n)
        edges += [(n + s, c, n + t) for s, out in enumerate(moves) for c, t in out.items()]
        n += len(moves)
    bits = np.array([np.log2(len(x) + 2) for x in coded.values()])
    return LanguageModel(list(coded), classes, np.array(roots, np.int64), np.array(edges, np.int64).reshape(-1, 3).T, n, bits)


def labelled_texts(docs: DataFrame) -> DataFrame:
    """(lang, text) of every document that names its language and lies outside the held-out fold."""
    return docs.where(F.col("lang").isNotNull() & ~in_fold(F.col("doc_id")) & (F.length("text") > 0)).select("lang", "text")


def usual_words(texts: DataFrame, one_in: int = 50_000) -> dict[str, str]:
    """Per language the words that make up at least one in `one_in` of all its words, most frequent first.

    All texts are counted in full. At most `one_in` words can be that frequent, so the result stays small for any table.
    Scripts that put no spaces between words are counted by pairs of signs.
    """
    words = texts.select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).groupBy("lang", "word").count()
    totals = words.groupBy("lang").agg(F.sum("count").alias("total"))
    found: dict[str, list[str]] = {}
    for row in sorted(words.join(F.broadcast(totals), "lang").where(F.col("count") * one_in >= F.col("total")).collect(), key=lambda r: (-r["count"], r.word)):
        found.setdefault(row.lang, []).append(row.word)
    return {lang: " ".join(own) for lang, own in found.items()}


def train(docs: DataFrame) -> LanguageModel:
    """Learn every non-null `lang` from all documents outside the held-out fold."""
    return build_model(usual_words(labelled_texts(docs)))


def count_phrases(model: LanguageModel, table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases that each text needs in each language. A phrase also ends where a block of `BLOCK` bytes ends."""
    lengths = np.diff(offsets)
    blocks = -(-lengths // BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    padded = np.zeros(int(first[-1]) * BLOCK, np.int16)
    padded[np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - offsets[:-1], lengths)] = model.classes[data]
    steps = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
    width = int(model.classes.max()) + 1
    out = np.zeros((len(lengths), len(model.languages)))
    filled = np.flatnonzero(blocks)
    for k, root in enumerate(model.roots):
        state = np.full(steps.shape[1], root * width, np.int32)
        phrases = np.ones(steps.shape[1], np.int32)
        for row in steps:
            state = table.take(np.add(state, row, dtype=np.int64))
            ended = state >> 31
            phrases -= ended
            state ^= ended
        if len(filled):
            out[filled, k] = np.add.reduceat(phrases, first[filled])
    return out


def predictor(spark: SparkSession, model: LanguageModel):
    """A column function: text to struct(lang, score, phrase_rate).

    `score` is the share of the best language when each is weighted by its code length, and `phrase_rate` the phrases
    per byte it needs: near 1 where no learned language explains the text. Texts that are null or have no letter are
    `und` with score 0; ties go to the first language by name. A filter on the result does not run the model again.
    """
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("phrase_rate", pa.float64())])

    @F.arrow_udf("struct<lang:string,score:double,phrase_rate:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        table = model.table()
        for texts in batches:
            data, offsets = text_bytes(texts)
            counts = [count_phrases(model, table, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in row_groups(offsets)]
            counts = np.concatenate(counts) if counts else np.zeros((0, len(model.languages)))
            bits = counts * model.phrase_bits
            best = bits.argmin(1)
            share = 1 / np.exp2((bits.min(1, keepdims=True) - bits) / 16).sum(1)
            rate = counts[np.arange(len(best)), best] / np.maximum(np.diff(offsets), 1)
            langs = pa.array(model.languages, pa.string()).take(pa.array(best))
            yield pa.StructArray.from_arrays([langs, pa.array(share), pa.array(rate)], fields=list(kind))

    def column(text):
        lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(1.0).alias("phrase_rate"))
        if not model.languages:
            return none
        return F.when(lettered, predict.asNondeterministic()(text)).otherwise(none)

    return column


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from its whole text alone. Repeated rows each get their row."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", predictor(spark, train(docs))(F.col("text")).alias("found"))
    return found.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.phrase_rate")


def phrase_limits(texts: DataFrame, predict, share: float = 0.99, margin: float = 1.4) -> dict[str, float]:
    """Phrases per byte up to which a text counts as written in each language.

    It is `margin` times the rate that a `share` of all labelled texts of the language keep to. Text in a language that was
    never learned needs more phrases than that in any other. A language with fewer than 20 texts takes the greatest limit
    of the others; without any, all texts pass. Rates are rounded, so that few distinct ones are held at a time.
    """
    own = texts.select("lang", predict(F.col("text")).alias("found")).where("found.lang = lang")
    rates = own.groupBy("lang").agg(F.count("lang").alias("n"), F.percentile(F.round("found.phrase_rate", 4), share).alias("rate")).collect()
    limits = {row.lang: margin * row.rate for row in rates if row.n >= 20}
    widest = max(limits.values(), default=float("inf"))
    return {row.lang: limits.get(row.lang, widest) for row in rates}


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains; name the language where it was null.

    All labelled texts make the model, and the limit of what it explains.
    """
    model = train(docs)
    predict = predictor(spark, model)
    limits = phrase_limits(labelled_texts(docs), predict)
    widest = max(limits.values(), default=float("inf"))
    found = docs.withColumn("__found", predict(F.col("text")))
    limit = F.coalesce(*[F.when(F.col("__found.lang") == lang, F.lit(most)) for lang, most in limits.items()], F.lit(widest))
    kept = found.where((F.col("__found.lang") != UNDETERMINED) & (F.col("__found.phrase_rate") <= limit))
    return kept.withColumn("lang", F.coalesce("lang", "__found.lang")).drop("__found")
