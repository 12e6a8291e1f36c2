"""Token counts of documents, from their pre-tokens, of which the common ones are encoded only once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayledger.llm.storage import stored
from stayledger.llm.text_arrays import mixed, run_codes, slices

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
FREQUENT = 1 << 19
HELD_PRETOKENS = 1 << 20
PIECE_POINTS = 1 << 20

OTHER, LETTER, NUMBER, SPACE, SPECIAL = range(5)
_SPECIAL_POINT = 0x110000
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _classes() -> np.ndarray:
    """The class of every code point as byte-level pre-tokenisation tells them apart."""
    table = np.zeros(_SPECIAL_POINT + 1, np.uint8)
    points = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, _SPECIAL_POINT)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, points):
            table[run.start() : run.end()] = kind
    table[_SPECIAL_POINT] = SPECIAL
    return table


def code_points(texts: list[str], special: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points in one array and each text's start; a special string becomes one point."""
    if special and any(mark in text for mark in special for text in texts):
        found = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))))
        parts, sizes = [], []
        for text in texts:
            pieces = [np.frombuffer(p.encode("utf-32-le"), np.uint32) for p in found.split(text)]
            joined = [x for p in pieces for x in (np.array([_SPECIAL_POINT], np.uint32), p)][1:]
            parts += joined
            sizes.append(sum(map(len, joined)))
        return np.concatenate(parts), np.cumsum([0, *sizes])
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, np.cumsum([0, *map(len, texts)])


def pretoken_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Flags the first code point of every pre-token.

    A pre-token is a run of letters, of numbers or of other marks, with one blank before it if
    there is one; the remaining white space before it; or an English contraction such as ``'ll``.
    Runs end where a text or a special string does.
    """
    kind = _classes()[points]
    size = len(points)
    first = np.zeros(size + 1, bool)
    first[texts] = True
    first[:-1] |= kind == SPECIAL
    first[1:] |= kind == SPECIAL
    breaks = first.copy()
    first[1:size] |= kind[1:] != kind[:-1]
    last_space = np.flatnonzero((kind == SPACE) & first[1:] & ~breaks[1:])
    first[last_space] = True
    first[last_space[points[last_space] == 32] + 1] = False

    quote = (points == 39) & first[:-1] & first[1:] & ~breaks[1:]
    at = np.flatnonzero(quote)
    padded = np.append(points, np.zeros(2, np.uint32))
    room = np.append(breaks, [True, True])
    for ending in _CONTRACTIONS:
        fits = padded[at + 1] == ord(ending[0])
        if len(ending) == 2:
            fits &= (padded[at + 2] == ord(ending[1])) & ~room[at + 2]
        hit = at[fits]
        first[hit + 1] = False
        after = hit + 1 + len(ending)
        first[after[after < size]] = True
        at = at[~fits]
    return first[:size]


def pretoken_codes(texts: list[str], special: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and text number of each pre-token, and all code points."""
    points, bounds = code_points(texts, special)
    if not len(points):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), points
    first = pretoken_starts(points, bounds)
    starts = np.flatnonzero(first)
    codes = run_codes(mixed(points.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), first, starts)
    return codes, starts, np.searchsorted(bounds, starts, side="right") - 1, points


def pretoken_texts(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, special: list[str]) -> list[str]:
    """The pre-tokens at ``starts`` to ``ends`` as strings; the first of ``special`` stands for every special string."""
    text = np.where(points == _SPECIAL_POINT, 0, points).astype(np.uint32).tobytes().decode("utf-32-le", "replace")
    return [special[0] if points[a] == _SPECIAL_POINT else text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def _tokenizer(path: str) -> tuple[Tokenizer, list[str]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def text_pieces(texts: list[str], special: list[str]) -> Iterator[list[str]]:
    """``texts`` as they are or, where one very long text stands alone, that text piece by piece.

    Cut before a blank between two letters, where a pre-token always starts.
    """
    if len(texts) != 1 or len(texts[0]) <= PIECE_POINTS or any(" " in mark for mark in special):
        yield texts
        return
    text, start, cut = texts[0], 0, regex.compile(r"(?<=\p{L}) (?=\p{L})")
    while found := cut.search(text, start + PIECE_POINTS):
        yield [text[start : found.start()]]
        start = found.start()
    yield [text[start:]]


def _distinct(special: list[str]):
    """A task function: texts to (code, piece, n), about one row per distinct pre-token of the task."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(known.view(np.int64)), pa.array(pieces, pa.string()), pa.array(counts)], names=["code", "piece", "n"]
            )

        parts = (part.column("text").to_pylist() for batch in batches for part in slices(batch, ["text"]))
        for part in parts:
            for texts in text_pieces([t or "" for t in part], special):
                codes, starts, _, points = pretoken_codes(texts, special)
                ends = np.append(starts[1:], len(points))
                codes, at, n = np.unique(codes, return_index=True, return_counts=True)
                place = np.searchsorted(known, codes)
                old = np.append(known, np.uint64(0))[place] == codes if len(known) else np.zeros(len(codes), bool)
                counts[place[old]] += n[old]
                at = at[~old]
                added = np.empty(len(at), object)
                added[:] = pretoken_texts(points, starts[at], ends[at], special)
                place = place[~old]
                known, counts, pieces = (
                    np.insert(known, place, codes[~old]), np.insert(counts, place, n[~old]), np.insert(pieces, place, added)
                )
                if len(known) > HELD_PRETOKENS:
                    yield rows()
                    known, counts, pieces = known[:0], counts[:0], pieces[:0]
        if len(known):
            yield rows()

    return collect


def _piece_tokens(tokenizer: Tokenizer, pieces: list[str]) -> np.ndarray:
    return np.array([len(x) for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)], np.int64)


def _encoded(path: str):
    """A task function: (code, piece, n) to (code, tokens)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, _ = _tokenizer(path)
        for batch in batches:
            tokens = _piece_tokens(tokenizer, batch.column("piece").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("code"), pa.array(tokens)], names=["code", "tokens"])

    return encode


def _text_tokens(path: str, codes: np.ndarray, tokens: np.ndarray):
    """A task function: (id, version, text) to (doc_id, version, n_bytes, n_tokens), one row for each text.

    ``tokens`` are those of the frequent pre-tokens ``codes``. The others are encoded where they are
    met, each once for all texts read together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, special = _tokenizer(path)
        for part in (part for batch in batches for part in slices(batch, ["text"])):
            n_bytes, n_tokens = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
            for texts in text_pieces([t or "" for t in part.column("text").to_pylist()], special):
                n_bytes += [len(t.encode()) for t in texts]
                found, starts, owner, points = pretoken_codes(texts, special)
                place = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
                counts, rare = tokens[place], np.flatnonzero(codes[place] != found)
                _, first, which = np.unique(found[rare], return_index=True, return_inverse=True)
                ends, at = np.append(starts[1:], len(points)), rare[first]
                counts[rare] = _piece_tokens(tokenizer, pretoken_texts(points, starts[at], ends[at], special))[which]
                n_tokens += np.bincount(owner, counts, part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("version"), pa.array(n_bytes), pa.array(n_tokens)], names=["doc_id", "version", "n_bytes", "n_tokens"]
            )

    return count


def frequent_pretokens(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``n``, ``most`` at the most.

    Counts are first sorted into steps of about a tenth; the rows above the lowest step that still
    fits are taken whole. So a driver that reads them gets one bounded table, however many
    partitions ``counts`` has.
    """
    step = F.floor(F.log2("n") * 8).cast("int")
    fits, total = None, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > most:
            break
        fits = row["step"]
    return counts.where(step >= fits) if fits is not None else counts.limit(0)


def lookup_table(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``encoded`` (code, tokens) as two arrays in order of code, closed by a last code without tokens.

    Read as Arrow columns: half a million rows as Python objects would take hundreds of MB.
    """
    table = encoded.toArrow()
    codes = table.column("code").to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return np.append(codes[order], ~np.uint64(0)), np.append(table.column("tokens").to_numpy()[order], 0)


def vocabulary_file(tokenizers: str | None = None) -> str:
    """The vocabulary in the folder ``tokenizers``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per row of ``docs``, as the byte-level BPE file ``vocabulary`` encodes the texts.

    A first pass counts the distinct pre-tokens of all texts. The commonest, up to ``FREQUENT`` of
    them, are encoded once, and every task of the second pass knows their counts. It encodes the
    others itself while it counts its documents, so no rows leave it but one for each text. Token
    ids are never stored.

    Null and empty texts have no tokens. Special strings inside a text count as the one token they
    are. Repeated rows give one row; an id with several texts gives one row for each. Other columns
    are ignored.
    """
    counts = _row_counts(docs, vocabulary, id_col, text_col)
    return counts.groupBy("doc_id", "version").agg(F.max("n_bytes").alias("n_bytes"), F.max("n_tokens").alias("n_tokens")).drop("version")


def row_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens) for every row of ``docs`` (doc_id, text), repeated rows included; see ``count_tokens``."""
    return _row_counts(docs, vocabulary, "doc_id", "text").select("doc_id", "n_tokens")


def _row_counts(docs: DataFrame, vocabulary: str, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, version, n_bytes, n_tokens) for every row of ``docs``; ``version`` is the text's hash."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    special = _tokenizer(vocabulary)[1]
    distinct = (
        texts.select("text").mapInArrow(_distinct(special), "code bigint, piece string, n bigint")
        .groupBy("code", "piece").agg(F.sum("n").alias("n"))
    )
    frequent = frequent_pretokens(stored(distinct, "pretoken-counts"), FREQUENT)
    codes, tokens = lookup_table(frequent.mapInArrow(_encoded(vocabulary), "code bigint, tokens bigint"))
    return texts.select("id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        _text_tokens(vocabulary, codes, tokens), "doc_id bigint, version bigint, n_bytes bigint, n_tokens bigint"
    )


def document_token_counts(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document in ``folder`` and whether it exceeds a context of 1,024 tokens.

    ``tokenizers`` is the folder of vocabulary files, by default the one named by TOKENIZER_DIR.
    """
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_file(tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
