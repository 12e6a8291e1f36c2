"""Near-duplicate documents by improved consistent weighted sampling over TF-IDF word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.components import connected_components
from stayledger.llm.storage import stored
from stayledger.llm.text_arrays import mixed, shingle_windows, slices, word_codes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 14
BAND_ROWS = 5
IDF_BUCKETS = 1 << 16
#: Texts of a crowded bucket are compared in blocks of about this many.
BLOCK_TEXTS = 1024
#: Bits of the sketch by which the difference of two texts is estimated before they are compared in full.
SKETCH_BITS = 1024
SIGNATURE = "id bigint, content bigint, bands array<bigint>, sketch struct<level: int, size: bigint, bits: array<bigint>>"

_random = np.random.default_rng(7)
_DRAWS = 1 << 16
_R = _random.gamma(2.0, 1.0, _DRAWS).astype(np.float32)
_LOG_C = np.log(_random.gamma(2.0, 1.0, _DRAWS)).astype(np.float32)
_BETA = _random.random(_DRAWS).astype(np.float32)
_STREAMS = _random.integers(1, 2**63, BANDS * BAND_ROWS * 4, dtype=np.uint64) | np.uint64(1)


def word_idf(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency per hashed word, counted over every document of (id, text).

    Words are hashed into a fixed number of buckets, so the table that every task receives has the
    same size (half a megabyte) for any corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(IDF_BUCKETS, np.int64), 0
        for batch in batches:
            for part in slices(batch, ["text"]):
                codes, bounds = word_codes(part.column("text"))
                text = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(bounds))
                pairs = np.unique(text * np.uint64(IDF_BUCKETS) + codes % np.uint64(IDF_BUCKETS))
                seen += np.bincount((pairs % np.uint64(IDF_BUCKETS)).astype(np.int64), minlength=IDF_BUCKETS)
                total += part.num_rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(seen[used], total))], names=["bucket", "n"]
        )

    counts = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    bucket, n = table.column("bucket").to_numpy(), table.column("n").to_numpy()
    total = max(1, int(n[bucket == -1].sum()))
    seen = np.zeros(IDF_BUCKETS)
    seen[bucket[bucket >= 0]] = n[bucket >= 0]
    return (np.log((total + 1) / (seen + 1)) + 1).astype(np.float32)


def weighted_shingles(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys (text number in the upper 16 bits, shingle hash below) and their TF-IDF weights.

    A shingle weighs its count in the text times the mean inverse document frequency of its words.
    Rare wording thus counts more than stock phrases, while a passage doesn't lose weight for
    standing in many copies of one document.
    """
    codes, bounds = word_codes(texts)
    text, first, end = shingle_windows(bounds, SHINGLE_WORDS)
    padded = np.append(codes, np.zeros(SHINGLE_WORDS, np.uint64))
    shingle = np.zeros(len(text), np.uint64)
    for j in range(SHINGLE_WORDS):
        shingle = shingle * np.uint64(0x9E3779B97F4A7C15) + np.where(first + j < end, padded[first + j], np.uint64(j))
    sums = np.append(0.0, np.cumsum(idf[(codes % np.uint64(IDF_BUCKETS)).astype(np.int64)], dtype=np.float64))
    mean_idf = (sums[end] - sums[first]) / np.maximum(end - first, 1)
    keys = (text.astype(np.uint64) << np.uint64(48)) | (mixed(shingle) >> np.uint64(16))
    keys, at, count = np.unique(keys, return_index=True, return_counts=True)
    return keys, np.round(count * mean_idf[at], 6)


def consistent_samples(keys: np.ndarray, weights: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers with shingles, and ``samples`` consistent weighted samples of each.

    Two texts agree in a sample with the probability of their weighted Jaccard similarity. The
    gamma and uniform draws of a shingle come from fixed tables, picked by its hash and the
    sample's number.
    """
    text = (keys >> np.uint64(48)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(text)))
    shingle = mixed(keys & np.uint64(0xFFFFFFFFFFFF))
    log_weight = np.log(weights).astype(np.float32)
    out = np.zeros((len(starts), samples), np.uint64)
    for k in range(samples if len(starts) else 0):
        draw = ((shingle * _STREAMS[k]) >> np.uint64(48)).astype(np.int32)
        r, beta = _R[draw], _BETA[draw]
        t = np.floor(log_weight / r + beta)
        a = _LOG_C[draw] - r * (t - beta + np.float32(1))
        hits = np.flatnonzero(a == np.repeat(np.minimum.reduceat(a, starts), sizes))
        at = hits[np.searchsorted(hits, starts)]
        out[:, k] = mixed(shingle[at] + t[at].astype(np.int64).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return text[starts], out


def parity_sketches(keys: np.ndarray, weights: np.ndarray) -> pa.StructArray:
    """A sketch of each text's weighted shingles that tells by how much two texts differ.

    A shingle of weight 4 stands for four elements, and each element flips one bit. What two texts
    share cancels out when their bits are combined, so the set bits count their difference. Long
    texts keep one element in 2^level, and each text has bits for its own and the next level, since
    similar texts are at most one level apart.
    """
    text = keys >> np.uint64(48)
    row = np.cumsum(np.append(True, text[1:] != text[:-1])) - 1
    rounding = (keys & np.uint64(0xFFFFFF)).astype(np.float64) / (1 << 24)
    copies = np.maximum(np.floor(weights + rounding), 1).astype(np.int64)
    size = np.bincount(row, copies).astype(np.int64)
    level = np.maximum(np.floor(np.log2(size / SKETCH_BITS)), 0).astype(np.int32)
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    element = np.repeat(keys & np.uint64(0xFFFFFFFFFFFF), copies) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    element, row = mixed(element), np.repeat(row, copies)
    words = SKETCH_BITS // 64
    bits = np.zeros(len(size) * words * 2, np.uint64)
    for step in (0, 1):
        rate = (np.uint64(1) << (level + step).astype(np.uint64)) - np.uint64(1)
        kept = (element >> np.uint64(24)) & rate[row] == 0
        place = (element[kept] & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
        flipped = np.uint64(1) << (place & 63).astype(np.uint64)
        np.bitwise_xor.at(bits, row[kept] * words * 2 + step * words + (place >> 6), flipped)
    return pa.StructArray.from_arrays([pa.array(level), pa.array(size), _lists(bits.reshape(len(size), -1))], names=["level", "size", "bits"])


def _sketch_arrays(sketches: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Levels and sizes of sketches, and their bits by text, level and word."""
    level, size, bits = sketches.flatten()
    bits = np.asarray(bits.flatten()).view(np.uint64)
    return np.asarray(level), np.asarray(size), bits.reshape(len(level), 2, SKETCH_BITS // 64)


def _close(a: tuple[np.ndarray, ...], in_a: np.ndarray, b: tuple[np.ndarray, ...], in_b: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sketches, rows ``in_a`` of ``a`` and ``in_b`` of ``b``, differ by so little that their texts may reach the threshold.

    The limit lies four standard errors beyond the difference of a pair at the threshold: those of
    bits that several elements flip, of rounded weights and, in long texts, of the elements kept.
    """
    level_a, level_b = a[0][in_a], b[0][in_b]
    level = np.maximum(level_a, level_b)
    bits_a, bits_b = a[2][in_a, np.minimum(level - level_a, 1)], b[2][in_b, np.minimum(level - level_b, 1)]
    differing = np.bitwise_count(bits_a ^ bits_b).sum(axis=1, dtype=np.int64)
    most = (a[1][in_a] + b[1][in_b]) * ((1 - threshold) / (1 + threshold)) / np.exp2(level)
    variance = np.expm1(most * (4 / SKETCH_BITS)) * (SKETCH_BITS / 4) - np.where(level == 0, most * 0.75, 0.0)
    most = most + 4 * np.sqrt(variance) + 1
    limit = (1 - np.exp(most * (-2 / SKETCH_BITS))) * (SKETCH_BITS / 2)
    return (np.abs(level_a - level_b) <= 1) & (differing <= limit)


def _lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix of 64-bit codes as one list per row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1).view(np.int64)))


def _signatures(idf: np.ndarray):
    """A task function: (id, text) to (id, content hash, band hashes, sketch); texts without words give no row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, ["text"]):
                keys, weights = weighted_shingles(part.column("text"), idf)
                text, samples = consistent_samples(keys, weights, BANDS * BAND_ROWS)
                if not len(text):
                    continue
                codes, bounds = word_codes(part.column("text"))
                place = np.arange(len(codes), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
                sums = np.append(np.uint64(0), np.cumsum(mixed(codes + place * np.uint64(0x9E3779B97F4A7C15))))
                content = sums[bounds[text + 1]] - sums[bounds[text]]
                bands = np.zeros((len(text), BANDS), np.uint64)
                for j in range(BAND_ROWS):
                    bands = mixed(bands * np.uint64(31) + samples[:, j::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(text)), pa.array(content.view(np.int64)), _lists(bands),
                        parity_sketches(keys, weights),
                    ],
                    names=["id", "content", "bands", "sketch"],
                )

    return sign


def _similar(idf: np.ndarray, threshold: float):
    """A task function: (a, b, text_a, text_b) to the pairs (a, b) whose weighted Jaccard similarity reaches the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, ["text_a", "text_b"]):
                keys_a, weights_a = weighted_shingles(part.column("text_a"), idf)
                keys_b, weights_b = weighted_shingles(part.column("text_b"), idf)
                rows = part.num_rows
                total = np.bincount((keys_a >> np.uint64(48)).astype(np.int64), weights_a, rows)
                total += np.bincount((keys_b >> np.uint64(48)).astype(np.int64), weights_b, rows)
                shared, in_a, in_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
                common = np.bincount((shared >> np.uint64(48)).astype(np.int64), np.minimum(weights_a[in_a], weights_b[in_b]), rows)
                kept = pa.array(common >= threshold * (total - common) - 1e-9)
                yield part.select(["a", "b"]).filter(kept)

    return verify


def _verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar enough by their whole texts."""
    with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(idf, threshold), "a bigint, b bigint"), "near-duplicate-links")


def _labelled(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """``buckets`` (bucket, id) with the class each id belongs to so far."""
    roots = connected_components(links).select(F.col("node").alias("id"), "root")
    return buckets.join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("class"))


def _close_pairs(threshold: float):
    """A task function: (a, b, sketch_a, sketch_b) to the pairs (a, b) that their sketches don't rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.arange(batch.num_rows)
            kept = _close(_sketch_arrays(batch.column("sketch_a")), row, _sketch_arrays(batch.column("sketch_b")), row, threshold)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    return compare


def _close_in_blocks(threshold: float, heads_only: bool):
    """A task function: rows sorted by bucket and block to the pairs (a, b) of different classes left to compare."""

    def pairs(block: pa.RecordBatch, run: np.ndarray) -> pa.RecordBatch:
        column = lambda name: block.column(name).to_numpy(zero_copy_only=False)
        ids, classes, buckets, left, right, head = map(column, ("id", "class", "bucket", "left", "right", "head"))
        bands = np.asarray(block.column("bands").flatten()).reshape(-1, BANDS)
        sketches = _sketch_arrays(block.column("sketch"))
        found, first, apart = [np.zeros((0, 2), np.int64)], np.arange(len(ids)), 0
        while len(first):
            apart += 1
            first = first[first + apart < len(ids)]
            first = first[run[first] == run[first + apart]]
            a, b = first, first + apart
            meet = (classes[a] != classes[b]) & (left[a] & right[b] | right[a] & left[b])
            if heads_only:
                meet &= head[a] | head[b]
            a, b = a[meet], b[meet]
            near = _close(sketches, a, sketches, b, threshold)
            a, b = a[near], b[near]
            shared = np.argmax(bands[a] == bands[b], axis=1)
            here = bands[a, shared] == buckets[a]
            found.append(np.sort(np.stack([ids[a[here]], ids[b[here]]], axis=1), axis=1))
        both = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            batch = batch if held is None else pa.concat_batches([held, batch])
            bucket, block = np.asarray(batch.column("bucket")), np.asarray(batch.column("block"))
            run = np.cumsum(np.append(False, (bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])))
            last = int(np.searchsorted(run, run[-1])) if len(run) else 0
            held = batch.slice(last)
            yield pairs(batch.slice(0, last), run[:last])
        if held is not None:
            yield pairs(held, np.zeros(held.num_rows, np.int64))

    return compare


def _across_classes(labelled: DataFrame, signatures: DataFrame, threshold: float, heads_only: bool = True) -> DataFrame:
    """Pairs (a, b) left to compare: each text of a bucket with one text, or all, of every other class in it.

    The texts outside a bucket's largest class meet all of its texts. In a bucket of many texts
    (which share a common passage, say) both sides are dealt to blocks, and every block of the one
    meets every block of the other, so no task gets a whole crowded bucket. A pair that meets in
    several buckets is taken from its first shared band only.
    """
    classes = labelled.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    sizes = classes.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("classes"), F.sum("n").alias("n"), F.max(F.struct("n", "class")).alias("largest")
    ).where("classes > 1")
    blocks = lambda n: F.ceil(n / BLOCK_TEXTS).cast("bigint")
    sizes = sizes.select("bucket", F.col("largest.class").alias("largest"), blocks(F.col("n")).alias("across"), blocks(F.col("n") - F.col("largest.n")).alias("down"))
    heads = classes.select("bucket", "id", F.lit(True).alias("head"))
    rows = labelled.join(sizes, "bucket").join(heads, ["bucket", "id"], "left").join(signatures.select("id", "bands", "sketch"), "id")
    code, other = F.xxhash64("id"), F.col("class") != F.col("largest")
    rows = rows.withColumn("row", F.when(other, F.pmod(code, "down")).otherwise(-1)).withColumn("column", F.pmod(code, "across"))
    as_right = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("down") - 1), lambda k: k * F.col("across") + F.col("column"))
    as_left = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("across") - 1), lambda k: F.col("row") * F.col("across") + k)
    dealt = rows.withColumn("block", F.explode(F.when(other, F.array_union(as_right, as_left)).otherwise(as_right))).select(
        "bucket", "block", "id", "class", F.coalesce("head", F.lit(False)).alias("head"), "bands", "sketch",
        (F.floor(F.col("block") / F.col("across")) == F.col("row")).alias("left"), (F.col("block") % F.col("across") == F.col("column")).alias("right"),
    )
    in_blocks = dealt.repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    return in_blocks.mapInArrow(_close_in_blocks(threshold, heads_only), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id among its near-duplicates.

    Texts are compared as weighted sets of five-word shingles, case and punctuation aside. Equal
    word sequences are merged first, so copies cost nothing further. Of the distinct texts, those
    that share a band of consistent weighted samples, and whose sketches don't rule it out, are
    candidates: first each text against the smallest id it meets, then against one text of every
    other class in its buckets, until a pass finds no new link, and last against all texts of the
    classes that still share a bucket with its own. Every link is verified by the exact weighted Jaccard similarity of the
    whole texts, and classes are the connected components of the links.

    A text of fewer than five words is one shingle. A null text, or one without words, is like no
    other and keeps its own id as class. Repeated rows give one row. A null id is dropped, since
    no class could name it. Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    idf = word_idf(texts)
    signed = stored(texts.mapInArrow(_signatures(idf), SIGNATURE), "near-duplicate-bands")
    first: Column = F.min(F.struct("id", "bands", "sketch"))
    distinct_texts = stored(signed.groupBy("content").agg(first.alias("first")).select("content", "first.*"), "near-duplicate-texts")

    banded = distinct_texts.select("id", F.explode("bands").alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(banded.join(leaders, "bucket").select("bucket", "id", "leader"), "near-duplicate-buckets")
    sketches = distinct_texts.select("id", "sketch")
    led = buckets.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    near = led.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b").mapInArrow(_close_pairs(threshold), "a bigint, b bigint")
    pairs = near.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    tested = links = _verified(pairs, texts, idf, threshold)
    while True:
        labelled = stored(_labelled(buckets.select("bucket", "id"), links), "near-duplicate-classes")
        pairs = stored(_across_classes(labelled, distinct_texts, threshold).join(tested, ["a", "b"], "left_anti"), "near-duplicate-pairs")
        found, tested = _verified(pairs, texts, idf, threshold), tested.unionByName(pairs)
        if found.isEmpty():
            break
        links = links.unionByName(found)
    pairs = _across_classes(labelled, distinct_texts, threshold, heads_only=False).join(tested, ["a", "b"], "left_anti")
    found = _verified(stored(pairs, "near-duplicate-pairs"), texts, idf, threshold)
    if not found.isEmpty():
        labelled = stored(_labelled(buckets.select("bucket", "id"), links.unionByName(found)), "near-duplicate-classes")

    roots = labelled.select("id", "class").distinct()
    classes = distinct_texts.join(roots, "id", "left").select("content", F.coalesce("class", "id").alias("class_id"))
    members = signed.join(classes, "content").groupBy("id").agg(F.min("class_id").alias("class_id"))
    return (
        texts.select("id").distinct().join(members, "id", "left")
        .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"))
    )


def near_duplicate_classes(spark, folder: str) -> DataFrame:
    """The near-duplicate class of every document in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
