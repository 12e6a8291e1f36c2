"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.storage import stored
from stayledger.llm.token_counts import row_tokens, vocabulary_file

SEQUENCE_LENGTHS = (2048, 4096, 8192, 16384)
SHARD_PIECES = 100_000
START_COST = 128
ATTENTION_LENGTH = 65536


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence: a fixed part, one unit a token, and attention that grows with its square."""
    return START_COST + length + length * length / ATTENTION_LENGTH


def pack(lengths: Sequence[int], permitted: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Best-fit packing of ``lengths``, given in descending order, into bins of the ``permitted`` sizes.

    Each piece goes to the open bin that it fills best. If it fits none, a bin is opened in the
    size whose expected cost per token is least, judging by what the pieces still to come could
    add to it. At the end each bin shrinks to the smallest permitted size that holds its contents.
    Returns each piece's bin and offset, and each bin's size.
    """
    permitted = sorted(permitted)
    fitting = np.searchsorted(permitted, np.arange(permitted[-1] + 1)).tolist()
    cost = [sequence_cost(size) for size in permitted]
    waiting = np.bincount(lengths, minlength=permitted[-1] + 1).tolist() if len(lengths) else []
    left = sum(1 << size for size, n in enumerate(waiting) if n and size)
    rooms: dict[int, list[int]] = {}
    open_rooms = 0
    content: list[int] = []
    bins, offsets = [], []
    for length in lengths:
        waiting[length] -= 1
        if not waiting[length] and length:
            left ^= 1 << length
        fits = open_rooms >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            chosen = rooms[space].pop()
            if not rooms[space]:
                open_rooms ^= 1 << space
        else:
            best = None
            for size in permitted[fitting[length] :]:
                filled = length
                while more := left & ((1 << (size - filled + 1)) - 1):
                    filled += more.bit_length() - 1
                rate = cost[fitting[filled]] / max(filled, 1)
                if best is None or rate < best[0]:
                    best = rate, size
            chosen, space = len(content), best[1]
            content.append(0)
        bins.append(chosen)
        offsets.append(content[chosen])
        content[chosen] += length
        space -= length
        if not rooms.get(space):
            rooms[space] = []
            open_rooms |= 1 << space
        rooms[space].append(chosen)
    return bins, offsets, [permitted[fitting[filled]] for filled in content]


def pack_documents(
    docs: DataFrame, length: Column | None = None, permitted: Sequence[int] = SEQUENCE_LENGTHS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Where every document of ``docs`` (doc_id, text) stands in the training sequences.

    Returns (doc_id, start, length, sequence_id, sequence_length, offset): tokens ``start`` to
    ``start + length`` of the document stand at ``offset`` of that sequence. ``length`` gives a
    document's tokens, by default the bytes of its UTF-8 text, as byte-level models read it. A
    document longer than the longest sequence is cut into full sequences and a rest.

    Pieces are dealt to shards of about ``shard_pieces`` by hash and packed shard by shard; only
    ids and lengths move, never texts. Null and empty texts have length 0 and take a place without
    tokens. Repeated rows are packed as often as they occur. Other columns are ignored.
    """
    longest = max(permitted)
    size = F.coalesce(length if length is not None else F.octet_length("text"), F.lit(0)).cast("bigint")
    sized = docs.select("doc_id", size.alias("tokens"))
    starts = F.sequence(F.lit(0), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(longest).cast("bigint"))
    pieces = stored(
        sized.withColumn("start", F.explode(starts)).select(
            "doc_id", "start", F.least(F.col("tokens") - F.col("start"), F.lit(longest)).cast("int").alias("length")
        ),
        "document-pieces",
    )
    shards = max(1, -(-pieces.count() // shard_pieces))

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets, sizes = pack(table.column("length").to_pylist(), permitted)
        bins = np.asarray(bins, np.int64)
        shard = table.column("shard")[0].as_py()
        columns = {name: table.column(name) for name in ("doc_id", "start", "length")}
        return pa.table(columns | {
            "sequence_id": pa.array(bins + (shard << 32)),
            "sequence_length": pa.array(np.asarray(sizes, np.int32)[bins]),
            "offset": pa.array(offsets, pa.int32()),
        })

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(
        pack_shard, "doc_id bigint, start bigint, length int, sequence_id bigint, sequence_length int, offset int"
    )


def pack_by_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``pack_documents`` with lengths in tokens of the vocabulary in ``tokenizers`` (default: TOKENIZER_DIR)."""
    return pack_documents(row_tokens(docs, vocabulary_file(tokenizers)), F.col("n_tokens"))


def packed_documents(spark, folder: str) -> DataFrame:
    """The place of every document of ``folder`` in sequences of 2,048 to 16,384 tokens."""
    return pack_by_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
