"""Every stage of the corpus pipeline on a small corpus with planted documents and awkward column names."""

import corpus_pipeline
from pyspark.sql import functions as F
from stayledger.llm.token_counts import vocabulary_file
from tests.conftest import data_root
from tokenizers import Tokenizer


def test_stages_keep_what_they_should(spark, tmp_path):
    source, folder = f"{data_root()}/sf0.01", str(tmp_path)
    labels = spark.read.parquet(f"{source}/labels.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    good = docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id", "left_semi").where("n_chars > 1500").orderBy("doc_id").limit(5)
    copies = good.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    odd = docs.limit(2).withColumn("doc_id", F.col("doc_id") + 2_000_000).withColumn("text", F.when(F.col("doc_id") % 2 == 0, ""))
    docs = docs.unionByName(copies).unionByName(odd)
    # Names that the stages' own columns might have.
    for name in ("version", "copies", "_copies", "document", "group", "class_id", "kept"):
        docs = docs.withColumn(name, F.col("doc_id"))
    docs.write.parquet(f"{folder}/documents.parquet")

    left = {}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        left[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        if name != "pack sequences":
            assert docs.schema.names == before.schema.names
            assert docs.where("copies <> doc_id or version <> doc_id").isEmpty()

    good_ids = {r.doc_id for r in good.collect()}
    bad = {r.doc_id for r in labels.where("quality = 0").collect()}
    assert len(bad & left["accept quality"]) < 0.1 * len(bad)
    assert good_ids <= left["accept quality"]
    assert good_ids <= left["apply rules"] and not {i for i in left["apply rules"] if i >= 2_000_000}
    assert len(left["drop near-duplicates"] & (good_ids | {i + 1_000_000 for i in good_ids})) <= len(good_ids)
    assert not {i + 1_000_000 for i in good_ids} & left["drop near-duplicates"]
    assert left["mix to targets"] <= left["drop near-duplicates"]
    assert left["pack sequences"] == left["mix to targets"]
    tokenizer = Tokenizer.from_file(vocabulary_file())
    texts = [r.text or "" for r in before.select("text").collect()]
    assert docs.agg(F.sum("length")).first()[0] == sum(len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False))
