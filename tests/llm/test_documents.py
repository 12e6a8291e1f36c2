"""Corpus operators on small tables that the tests build, odd rows included."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayledger.llm.license_scan import RULES, SENTENCES, find_licenses, known_sentences
from stayledger.llm.near_duplicates import BANDS, IDF_BUCKETS, SIGNATURE, SIMILARITY, _across_classes, near_duplicates, weighted_shingles
from stayledger.llm.quality_classifier import fit_quality, quality_score
from stayledger.llm.quality_rules import judged_documents, robust_groups
from stayledger.llm.quoted_replies import reply_conversations
from stayledger.llm.sequence_packing import pack, pack_by_tokens, pack_documents
from stayledger.llm.source_mixing import TARGETS, _rate, fitted_steps, mixing_rates
from stayledger.llm.text_arrays import slices
from stayledger.llm.token_counts import FREQUENT, frequent_pretokens, lookup_table, row_tokens, vocabulary_file

SCHEMA = "doc_id bigint, text string, lang string, source string"


def prose(seed: int, words: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefghiklmnoprstuvwy") for _ in range(chosen.randint(2, 8))) for _ in range(words)]


def sentences(words: list[str]) -> str:
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(words))


def test_copies_and_near_copies_share_a_class(spark):
    base = prose(1, 300)
    rows = [(10, sentences(base)), (4, sentences(base).upper()), (30, sentences(base[:150] + ["other"] + base[151:]))]
    rows += [(100 + k, sentences(prose(100 + k, 200))) for k in range(20)]
    rows += [(50, None), (51, ""), (52, "!!"), (53, "two words"), (54, "Two words!"), (53, "two words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("class_id", F.lit("clash")).withColumn("id", F.lit(0))
    found = dict(near_duplicates(docs).collect())
    assert len(found) == len({i for i, _ in rows})
    assert found[10] == found[4] == found[30] == 4
    assert found[53] == found[54] == 53
    assert all(found[i] == i for i in (50, 51, 52, *range(100, 120)))


def test_large_group_of_near_copies_stays_whole(spark):
    base = prose(2, 200)
    changed = lambda k: sentences([f"new{k}" if i == (k * 7) % 200 else w for i, w in enumerate(base)])
    docs = spark.createDataFrame([(k, changed(k)) for k in range(300)], "doc_id bigint, text string")
    assert {r.class_id for r in near_duplicates(docs).collect()} == {0}


def test_texts_that_share_only_a_crowded_bucket_are_compared(spark):
    chosen = random.Random(6)
    bits = lambda: [chosen.getrandbits(63) for _ in range(32)]
    alike = bits()
    # Made-up signatures: all texts share their first band only, and two of them have equal sketches.
    rows = [(k, k, [5, *(1000 * k + j for j in range(1, BANDS))], (0, 900, alike if k in (70, 1900) else bits())) for k in range(1, 2500)]
    labelled = spark.createDataFrame([(5, k, k) for k, *_ in rows], "bucket bigint, id bigint, class bigint")
    pairs = _across_classes(labelled, spark.createDataFrame(rows, SIGNATURE), SIMILARITY).collect()
    assert [tuple(p) for p in pairs] == [(70, 1900)]


def test_classes_are_joined_by_a_link_between_their_last_texts(spark):
    turned = lambda words, at: words[:at] + words[at : at + 16][::-1] + words[at + 16 :]
    # Chosen so that the only band shared by texts 2 and 3 also holds 0 and 1, and each is like its neighbours in 0 - 2 - 3 - 1 only.
    one = prose(744, 200)
    other = turned(one, 20)
    texts = [turned(one, 80), turned(other, 140), one, other]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id bigint, text string")
    assert {r.class_id for r in near_duplicates(docs).collect()} == {0}


def test_no_documents_have_no_classes(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_counts_match_a_plain_count(spark):
    line = " ".join(prose(3, 12))
    texts = ["", None, " \t\n", "one", f"{line}\n{line}\n\n{line} |", sentences(prose(4, 400)), "a " * 40, "### x\n### x\n \n ", "é ñ z\r\nq"]
    docs = spark.createDataFrame([(k, t, None, "s") for k, t in enumerate(texts)], SCHEMA)
    for row in judged_documents(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words, row.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_outliers_of_a_group_are_refused(spark):
    rows = [(k, sentences(prose(k, 150 + k)), "en", "a") for k in range(80)]
    # Made-up junk: a symbol run after every word.
    rows += [(900, " ".join(w + "###" for w in prose(9, 150)), "en", "a")]
    kept = {r.doc_id for r in judged_documents(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(80))


def test_classifier_tells_held_out_texts(spark):
    good = [(k, sentences(prose(k, 80 + k)), 1) for k in range(120)]
    # Made-up junk: upper case with exclamation marks.
    poor = [(500 + k, " ".join(w.upper() + "!!" for w in prose(500 + k, 60 + k)), 0) for k in range(60)]
    rows = spark.createDataFrame(good + poor, "doc_id bigint, text string, quality int")
    model = fit_quality(rows.select("doc_id", "text"), rows.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = rows.where("doc_id % 2 = 1").withColumn("score", quality_score(model)("text")).collect()
    assert all((r.score >= 0.7) == (r.quality == 1) for r in scored)
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string").select(quality_score(model)("text").alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())


def test_classifier_without_labels_is_undecided(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert fit_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int")) is None
    assert docs.select(quality_score(None)("text").alias("s")).first().s == 0.5


def test_licences_are_read_from_ordered_sentences(spark):
    apache = ('Licensed under the Apache License, Version 2.0 (the "License");\n   you may not use this file except in compliance\n'
              " with the License. You may obtain a copy of the License at\n http://www.apache.org/licenses/LICENSE-2.0")
    rows = [(1, f"Some code\n\n{apache}\n\nUnless"), (2, "No stop here\nReleased under the MIT License.\nMore"), (3, None), (4, ""),
            (5, "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
            (2, "No stop here\nReleased under the MIT License.\nMore")]
    found = {(r.doc_id, r.license, r.times) for r in find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {(1, "Apache-2.0", 1), (2, "MIT", 1), (5, None, 1)}


def test_every_listed_licence_is_found_in_its_own_wording(spark):
    wordings = {name: wording.replace("{}", "Example & Sons, Inc.") for name, wording in SENTENCES.items()}
    one = spark.createDataFrame(list(wordings.items()), "name string, text string")
    assert all(r.found == [r.name] for r in one.select("name", known_sentences(F.col("text")).alias("found")).collect())
    notices = [(k, "\n".join(wordings[name] for name in names)) for k, (_, names) in enumerate(RULES)]
    found = find_licenses(spark.createDataFrame(notices, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license, r.times, tuple(r.sentences)) for r in found) == [(k, name, 1, names) for k, (name, names) in enumerate(RULES)]


def test_a_wrapped_notice_below_an_unfinished_line_is_found(spark):
    # Made-up source headers.
    apache = ["Copyright 2020 X", "", 'Licensed under the Apache License, Version 2.0 (the "License");', "you may not use this file except in compliance",
              "with the License.", "You may obtain a copy of the License at", "", "    http://www.apache.org/licenses/LICENSE-2.0", "", "Unless"]
    rows = [(1, "\n".join(f"# {line}" for line in apache)), (2, "Copyright 2020 X\nReleased under\nthe MIT License.\nMore"),
            (3, "#\n# Released under the MIT License.\n#\n"), (4, "It was never released under the MIT License.")]
    found = {(r.doc_id, r.license, r.times) for r in find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {(1, "Apache-2.0", 1), (2, "MIT", 1), (3, "MIT", 1)}


def test_packing_places_every_token_once(spark):
    rows = [(k, "x" * (k * 37 % 9000)) for k in range(400)] + [(7000, "é" * 20_000), (7001, None), (7002, "")]
    placed = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), shard_pieces=150).toPandas()
    sizes = {k: len((t or "").encode()) for k, t in rows}
    assert placed.groupby("doc_id")["length"].sum().to_dict() == sizes
    for _, sequence in placed.groupby("sequence_id"):
        used = sequence[sequence["length"] > 0].sort_values("offset")
        assert (used["offset"].to_numpy()[1:] == (used["offset"] + used["length"]).to_numpy()[:-1]).all()
        assert used["length"].sum() <= sequence["sequence_length"].iloc[0]


def test_packed_lengths_are_token_counts(spark):
    # Made-up rows: repeats, one id with two texts, and texts without an id or without words.
    rows = [(1, "Packing counts tokens, not bytes. " * 900), (2, "short text"), (2, "short text"), (2, "another, longer text"), (3, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("version", F.lit("x")).withColumn("n_tokens", F.lit(-1))
    placed = pack_by_tokens(docs).collect()
    tokenizer = Tokenizer.from_file(vocabulary_file())
    sizes = [(k, len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for k, text in rows]
    whole = sorted((r.doc_id or 0, r.length) for r in placed)
    assert whole == sorted((k or 0, n) for k, n in sizes)
    assert pack_by_tokens(docs.limit(0)).count() == 0


def test_bins_shrink_to_their_contents():
    # The 9 opens a bin of 16, as two pieces of 3 are still to come, and both join it.
    assert pack([16, 9, 3, 3], [4, 8, 16]) == ([0, 1, 1, 1], [0, 0, 9, 12], [16, 16])
    # The 7 opens a bin of 16 too, but only the 1 is left to join it.
    assert pack([16, 7, 1], [4, 8, 16]) == ([0, 1, 1], [0, 0, 7], [16, 8])


def test_short_texts_keep_their_own_numbers():
    texts = pa.RecordBatch.from_pydict({"text": [f"w{k}" for k in range(70_000)]})
    parts = list(slices(texts, ["text"]))
    assert [p.num_rows for p in parts] == [65_536, 4_464]
    idf = np.ones(IDF_BUCKETS, np.float32)
    assert sum(len(np.unique(weighted_shingles(p.column("text"), idf)[0] >> np.uint64(48))) for p in parts) == 70_000


def test_rates_reach_the_targets(spark):
    def text(k: int) -> str:
        # Made-up marker words stand in for what tells the domains apart.
        mark = ["plain", "|", "nasty"][k % 3]
        return sentences(prose(k, 60)) + f" {mark} {mark}1 {mark}2 {mark}3"

    docs = spark.createDataFrame([(k, text(k)) for k in range(600)] + [(900, None)], "doc_id bigint, text string")
    names = ["clean", "rough", "toxic"]
    labelled = spark.createDataFrame([(k, names[k % 3]) for k in range(0, 600, 2)], "doc_id bigint, domain string")
    rated = mixing_rates(docs, labelled).toPandas()
    assert len(rated) == 601 and (rated["rate"] >= 0).all()
    for name, weight in TARGETS.items():
        assert abs((rated["tokens"] * rated["rate"] * rated[f"p_{name}"]).sum() / rated["tokens"].sum() - weight) < 0.01


@pytest.mark.parametrize("held, reached", [(19_000, True), (3_000, True), (1_000, False)])
def test_a_small_domain_is_raised_through_its_own_documents(spark, caplog, held, reached):
    rows = [(900_000 - held, 0.99, 0.0, 0.01), (100_000, 0.02, 0.98, 0.0), (held, 0.0, 0.0, 1.0)]
    members = spark.createDataFrame(rows, "tokens bigint, p_clean double, p_rough double, p_toxic double")
    used = members.withColumn("rate", _rate(fitted_steps(members, TARGETS), list(TARGETS))).toPandas()
    given = used["tokens"] * used["rate"]
    shares = {name: (given * used[f"p_{name}"]).sum() / given.sum() for name in TARGETS}
    assert (abs(shares["toxic"] - TARGETS["toxic"]) < 0.001) == reached
    assert ("domain toxic" in caplog.text) != reached
    assert given.sum() < 1_010_000 and used["rate"].max() <= 16


def test_replies_follow_what_they_quote(spark):
    # Made-up mail.
    rows = [
        (1, "t", 1, "a", "Shall we meet on Friday?\n\nThe hall is free."),
        (2, "t", 2, "b", "On Monday a wrote:\n> Shall we meet on   friday\n\nYes."),
        (3, "t", 3, "a", "> Yes.\n> > The hall is free.\nGood."),
        (4, "u", 4, "c", "> The hall is free.\nWhich hall?"),
        (5, "t", 5, "d", None),
    ]
    mail = spark.createDataFrame(rows + rows[:1], "message_id bigint, thread_id string, sent bigint, role string, text string")
    found = {r.message_id: (r.conversation_id, r.position, r.parent_id, r.text) for r in reply_conversations(mail).collect()}
    assert found == {
        1: (1, 1, None, "Shall we meet on Friday?\n\nThe hall is free."), 2: (1, 2, 1, "Yes."), 3: (1, 3, 2, "Good."),
        4: (4, 1, None, "Which hall?"), 5: (5, 1, None, ""),
    }


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_token_counts_equal_the_tokenizers(spark):
    from tokenizers import Tokenizer

    from stayledger.llm.token_counts import VOCABULARY, count_tokens

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    chosen = random.Random(5)
    parts = ["'s", "'ll", "''", " ", "  ", "\n", "\t", "a", "é", "漢", "12", "²", "!", "<|endoftext|>", "<|", "word", " ", "\r\n", "\U0001f600"]
    texts = ["".join(chosen.choice(parts) for _ in range(chosen.randint(0, 20))) for _ in range(3000)] + [None, "", "long " * 50_000, "it's 1 long text, " * 130_000]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {k: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for k, t in enumerate(texts)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
@pytest.mark.parametrize("frequent", [0, 40, 1 << 17])
def test_rare_words_are_counted_without_leaving_their_documents(spark, monkeypatch, frequent):
    monkeypatch.setattr("stayledger.llm.token_counts.FREQUENT", frequent)
    # Made-up words, most of them in one text only, and a text that comes twice.
    texts = [" ".join(prose(k, 30) + ["and", "the"] * 3) for k in range(40)] + ["the <|endoftext|> and", None]
    rows = [*enumerate(texts), (7, texts[7])]
    counted = row_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), vocabulary_file())
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    tokenizer = Tokenizer.from_file(vocabulary_file())
    assert sorted(map(tuple, counted.collect())) == sorted((k, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for k, t in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_the_driver_gets_one_bounded_table_of_frequent_pretokens(spark):
    from stayledger.llm.token_counts import frequent_pretokens

    counts = spark.range(20_000).selectExpr("id code", "1 tokens", "cast(1000000 / (id + 1) as bigint) n").repartition(64)
    top = sorted(r.code for r in frequent_pretokens(counts, 300).collect())
    assert 200 < len(top) <= 300 and top == list(range(len(top)))
    assert frequent_pretokens(counts, 0).collect() == []
    assert frequent_pretokens(counts.limit(0), 300).collect() == []


def test_frequent_pretokens_reach_the_driver_as_plain_arrays(spark):
    encoded = spark.range(100_000).selectExpr("xxhash64(id) code", "id % 7 tokens")
    lookup_table(encoded.limit(10))
    tracemalloc.start()
    codes, tokens = lookup_table(encoded)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(codes) == len(tokens) == 100_001 and (codes[1:] > codes[:-1]).all() and tokens.sum() == sum(k % 7 for k in range(100_000))
    assert peak < 80 * len(codes)


@pytest.mark.parametrize("seed", range(3))
def test_rates_are_the_least_squares_fit(spark, seed):
    """Against many small steps of plain projected gradient on the same random memberships."""
    chosen = np.random.default_rng(seed)
    chances = np.round(chosen.dirichlet([0.8, 0.1 + seed / 10, 0.05], 400), 2)
    tokens = chosen.integers(10, 5000, 400)
    rows = [(int(t), *map(float, p)) for t, p in zip(tokens, chances)]
    members = spark.createDataFrame(rows, "tokens bigint, p_clean double, p_rough double, p_toxic double")
    used = members.withColumn("rate", _rate(fitted_steps(members, TARGETS), list(TARGETS))).toPandas()

    def misses(given):
        return np.abs(given @ chances - np.array(list(TARGETS.values())) * tokens.sum()) / tokens.sum()

    rate, goal = np.ones(400), np.array(list(TARGETS.values())) * tokens.sum()
    scale = np.linalg.eigvalsh(chances.T @ (chances * tokens[:, None]))[-1]
    for _ in range(20_000):
        rate = np.clip(rate - chances @ ((rate * tokens) @ chances - goal) / scale, 0, 16)
    fitted = misses((used["tokens"] * used["rate"]).to_numpy())
    assert np.linalg.norm(fitted) < np.linalg.norm(misses(rate * tokens)) + 1e-4


def test_messages_keep_their_own_text_and_link_partial_quotes(spark):
    # Made-up mail with code, an own line that only looks like an introduction, and quotes of parts.
    code = "Try this:\n\n    def f(x):\n        return x > 1\n\n\nOn Friday the log wrote:\nnothing. Does it help?"
    rows = [
        (1, "t", 1, "a", code), (2, "t", 2, "b", "  Thanks. It is late."),
        (3, "t", 3, "c", "On Monday a wrote:\n\n> Does it\n> help?\n\n  Yes.\n\n\n  Both."),
        (4, "t", 4, "d", "> On Monday a wrote:\n>> return x > 1\n> Both.\nWhy?"), (5, "u", 5, "e", " \n> Both.\n"),
    ]
    mail = spark.createDataFrame([(*r, 0) for r in rows], "message_id bigint, thread_id string, sent bigint, role string, text string, position int")
    found = {r.message_id: (r.conversation_id, r.position, r.parent_id, r.text) for r in reply_conversations(mail).collect()}
    assert found == {
        1: (1, 1, None, code), 2: (2, 1, None, "  Thanks. It is late."), 3: (1, 2, 1, "  Yes.\n\n\n  Both."), 4: (1, 3, 3, "Why?"), 5: (5, 1, None, ""),
    }
    assert reply_conversations(mail.limit(0)).collect() == []


def test_common_notices_name_the_right_licence(spark):
    bsd = [SENTENCES[name].replace("{}", "the Regents of\n   Example University") for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    rows = [
        (1, "Copyright (c) 2020, X\n\n" + bsd[0] + "\n\n" + "\n".join(f"{k}. {line}" for k, line in enumerate(bsd[1:], 1)) + "\n\nTHIS SOFTWARE"),
        (2, "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;"), (3, "/* SPDX-License-Identifier: MIT */"),
        (4, "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n"),
        (5, SENTENCES["unlicense"] + "\n\nAnyone is free"), (6, SENTENCES["lgpl21-free"].replace("{}", "library")),
        (7, SENTENCES["gpl3-title"] + "\n\nThe end.\n\n" + SENTENCES["gpl-free"] + "\n\n" + SENTENCES["gpl-warranty"]),
        (8, "SPDX-License-Identifier: Unknown-1.0"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, license string")
    found = {r.doc_id: (r.license, r.times) for r in find_licenses(docs).collect()}
    assert found == {1: ("BSD-3-Clause", 1), 2: ("GPL-2.0-or-later", 1), 3: ("MIT", 1), 4: ("Apache-2.0", 1), 5: ("Unlicense", 1),
                     6: ("LGPL-2.1-or-later", 1), 7: ("GPL-3.0-only", 1)}
    assert find_licenses(docs.limit(0)).collect() == []


def test_outlier_estimate_has_the_smallest_determinant(spark):
    """Against the best of many random starts, each concentrated until its determinant stays."""
    chosen = np.random.default_rng(3)
    spread = np.diag([0.5, 0.3, 0.4, 0.2])
    points = np.vstack([chosen.normal(size=(240, 4)) @ spread, chosen.normal(size=(60, 4)) @ spread * 0.3 + [4, 3, 3, 2]])
    names = ["word_length", "symbols", "repeated_lines", "repeated_words"]
    rows = spark.createDataFrame([("g", *map(float, p)) for p in points], "group string, " + ", ".join(f"{n} double" for n in names))
    found = robust_groups(rows).first()
    factor = np.array([[found[f"f_{i}_{j}"] if j <= i else 0.0 for j in range(4)] for i in range(4)])
    least = np.diag([0.08, 0.05, 0.1, 0.15]) ** 2

    def concentrated(centre, cov):
        while True:
            gap = points - centre
            core = points[np.argsort(np.einsum("ij,jk,ik->i", gap, np.linalg.inv(cov), gap))[:225]]
            centre, after = core.mean(0), 1.49 * np.cov(core.T, bias=True) + least
            if np.linalg.det(after) >= np.linalg.det(cov) * (1 - 1e-9):
                return np.linalg.det(after)
            cov = after

    best = min(concentrated(part.mean(0), np.cov(part.T) * 1e6 + least) for part in (points[chosen.choice(300, 12, replace=False)] for _ in range(60)))
    assert np.linalg.det(factor @ factor.T) < 1.05 * best


def test_300_000_repeated_words_are_encoded_only_once(spark):
    """Words outside the table of frequent ones are encoded again by every task that meets them."""
    counts = spark.range(300_000).select("id", F.lit(2).cast("bigint").alias("n"))
    assert frequent_pretokens(counts, FREQUENT).count() == 300_000
