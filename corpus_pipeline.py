"""From raw documents to training sequences: filter, deduplicate, mix and pack a corpus.

Every stage takes the documents that the one before it kept. All but the last return documents
with the columns they came with; the last returns each document's place in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.near_duplicates import near_duplicates
from stayledger.llm.quality_classifier import ACCEPT, fit_quality, held_out, quality_score
from stayledger.llm.quality_rules import judged_documents
from stayledger.llm.sequence_packing import pack_by_tokens
from stayledger.llm.source_mixing import labelled_domains, mixing_rates
from stayledger.llm.storage import stored


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier, learnt from the labelled ones, scores as good.

    Null and empty texts get a score like any other; without labels every document stays.
    """
    model = fit_quality(docs, _labels(spark, folder).where(~held_out()))
    return docs.where(quality_score(model)("text") >= ACCEPT) if model else docs


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the fixed limits and aren't outliers of their language and source.

    Null and empty texts go, as do documents without an id.
    """
    return docs.join(judged_documents(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near-copies, the one with the smallest id.

    Of several rows with one id one stays.
    """
    first = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the domains reach their target weights.

    Without labels every document stays once.
    """
    rates = mixing_rates(docs, labelled_domains(_labels(spark, folder))).where("copies > 0").select("doc_id", "version", "copies")
    # Documents travel as one column, so theirs may have any names.
    whole = docs.select("doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("document"))
    uses = whole.join(rates, ["doc_id", "version"]).select("document", F.explode(F.sequence(F.lit(1), "copies")))
    return uses.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in training sequences of the permitted lengths, in tokens.

    A document that is there several times is placed as often; one without text has length 0.
    """
    return pack_by_tokens(docs)


STAGES = [
    ("accept quality", accept_quality),
    ("apply rules", apply_rules),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix to targets", mix_to_targets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written and read again before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
