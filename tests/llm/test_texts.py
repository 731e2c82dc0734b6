"""Operators on texts against brute force.  All texts are made up."""

import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlake.llm import batches, identifiers, licenses, likelihood, mixing, packing, simhash, token_counts, toxicity

# "score" and "label" clash with names that the operators use.
SCHEMA = "doc_id long, text string, score string, label string"
ODD = [None, "", "   ", "\n\n", "one", "ünï çödé 中文 🙂", "a" * 20_000, "1 2 3 4 5 " * 3_000, "tie tie tie tie"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_packing_is_an_exact_round_trip(spark, folder):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(1)
    texts = ODD + [" ".join(rng.choice(["lorem", "ipsum,", "it's", "x\n y"], n)) for n in rng.integers(1, 900, 60)]
    texts += ["a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|>", "<|endoftext| >"]
    docs = table(spark, texts + ["one"])
    special = packing.read_special_tokens(f"{folder}/byte_bpe_50k.json")
    rows = packing.pack_documents(docs, packing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken"), special=special).collect()
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        parts = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]]
    padding = 0
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        total = sum(r.length for r in parts)
        assert [r.offset for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]]
        assert total <= parts[0].tier
        padding += parts[0].tier - total
    assert padding < 1024 * spark.sparkContext.defaultParallelism


def test_token_counts_match_single_words(spark):
    vocabulary = token_counts.zipf_vocabulary(["▁", "a", "b", "▁a", "ab", "ba", "▁ab", "abab", "bb"])
    lowest = min(vocabulary.values()) - 1

    def best(word):
        path = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(path[s][0] + vocabulary[word[s:end]], path[s][1] - 1) for s in range(max(0, end - 5), end) if word[s:end] in vocabulary]
            size = len(word[end - 1].encode())
            path.append(max(ways) if ways else (path[-1][0] + size * lowest, path[-1][1] - size))
        return -path[-1][1]

    rng = np.random.default_rng(2)
    texts = ODD + [" ".join("".join(rng.choice(list("abü"), n)) for n in rng.integers(1, 9, 30)) for _ in range(20)]
    for r in token_counts.count_tokens(table(spark, texts), vocabulary).collect():
        words = (texts[r.doc_id] or "").split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(best("▁" + w) for w in words))


def test_network_prefers_the_order_it_was_trained_on(spark):
    rng = np.random.default_rng(3)
    chain = {"sun": ["rises", "sets"], "rises": ["early"], "sets": ["late"], "early": ["sun"], "late": ["sun"]}
    texts = []
    for _ in range(300):
        words = ["sun"]
        while len(words) < 20:
            words.append(str(rng.choice(chain[words[-1]])))
        texts.append(" ".join(words))
    seen, unseen = texts[:250], texts[250:]
    network = likelihood.fit_network(table(spark, seen), frequent=8, rare=4, width=8)
    mixed = [" ".join(rng.permutation(t.split())) for t in unseen]
    scores = {r.doc_id: r for r in likelihood.score_documents(table(spark, unseen + mixed + ODD), network).collect()}
    assert all(scores[i].log_likelihood > scores[i + 50].log_likelihood for i in range(50))
    assert scores[100].n_tokens == 0 and scores[100].log_likelihood == 0 and scores[100].mean_log_likelihood is None


def test_words_of_one_class_score_by_their_counts(spark):
    texts = ["the the the the"] * 20 + ["heron"] * 12 + ["egret"] * 3 + ["bittern"]
    model = likelihood.fit_network(table(spark, texts), frequent=1, rare=1, width=4)
    scored = likelihood.score_documents(table(spark, ["heron", "egret", "bittern", "qxzvk", "the"]), model)
    heron, egret, bittern, unknown, _ = (r.log_likelihood for r in scored.orderBy("doc_id").collect())
    assert np.allclose([heron - egret, egret - bittern, bittern - unknown], [np.log(4), np.log(3), 0])


def test_network_probabilities_sum_to_one(spark):
    rng = np.random.default_rng(4)
    follows, around = rng.integers(0, 9, (6, 6)).astype(float), rng.integers(0, 9, (6, 6)).astype(float)
    left, right, log_z = likelihood.train(follows, around, width=4, rounds=20)
    total = np.exp(left[:, None, 1:] + right[None, :, 1:] - log_z[:, :, None]).sum(2)
    assert np.allclose(total, 1, atol=1e-3)


def test_fingerprint_groups_match_all_pairs(spark):
    from xxhash import xxh64_intdigest

    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for _ in range(15):
        base = list(rng.choice(words, 250))
        for _ in range(6):
            copy = base.copy()
            for at in rng.integers(0, 250, rng.integers(0, 4)):
                copy[at] = str(rng.choice(words))
            texts.append(" ".join(copy))
    texts += texts[-3:]

    def fingerprint(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    expected, group = [fingerprint(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(expected):
            group[i] = min(group[j] for j, b in enumerate(expected) if (a ^ b).bit_count() <= 2)
    rows = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{f:016x}" for f in expected]
    assert [rows[i].component_id for i in range(len(texts))] == group
    kept = simhash.keep_one_of_each(table(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(1, texts[0])] * 3 + [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2] + " more")]
    rows += [(7, "another text with the same id")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), distance=8).collect()
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept) == [(0, "b0"), (1, "a0"), (7, "an"), (7, "c0")]


@pytest.mark.parametrize("distance", [1, 2])
def test_crowded_fingerprints_are_linked_like_others(spark, distance):
    # 5,000 fingerprints a few bits from one value, so that very many share each
    # partition, and some far away.
    rng = np.random.default_rng(6)
    flips = (1 << rng.integers(0, 63, (5_000, 6))) * (rng.random((5_000, 6)) < 0.6)
    near = np.unique(np.append(np.bitwise_xor.reduce(flips, axis=1) ^ (0b1011 << 20), rng.integers(0, 1 << 62, 50)))
    links = {(r.u, r.v) for r in simhash.links_within(spark.createDataFrame([(int(f),) for f in near], "fp long"), distance).collect()}
    apart = np.bitwise_count(near[:, None] ^ near[None, :])
    expected = {(int(near[i]), int(near[j])) for i, j in zip(*np.nonzero(apart <= distance)) if i < j}
    assert {tuple(sorted(pair)) for pair in links} == expected


def test_toxic_sentences_are_learned_and_located(spark):
    rng = np.random.default_rng(7)
    plain = [f"word{i}" for i in range(80)]

    def document(toxic):
        sentences = [" ".join(rng.choice(plain, 8)) for _ in range(6)]
        if toxic:  # a made-up insult with changing endings
            sentences[3] = f"you are a grobnak{rng.choice(['', 's', 'en'])} indeed"
        return ". ".join(sentences)

    labels = [int(i % 4 == 0) for i in range(200)]
    texts = [document(y) for y in labels]
    docs = table(spark, texts + ODD)
    marks = spark.createDataFrame([*enumerate(labels[:100]), (None, 1), (150, None)], "doc_id long, toxic int")
    model = toxicity.fit_on_sample(docs, marks)
    rows = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    held_out = range(100, 200)
    assert np.mean([(rows[i].score >= 0.7) == labels[i] for i in held_out]) > 0.95
    assert all("grobnak" in texts[i][s.start : s.end] for i in held_out for s in rows[i].offending if labels[i])
    assert all(0 <= r.score <= 1 for r in rows.values())
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.filter("doc_id >= 200").count() == len(ODD)


def test_length_alone_makes_no_text_toxic():
    # "grobnak" is a made-up insult.
    texts = [f"the weather was fine. we saw {i} birds. {'you grobnak' if i % 4 == 0 else 'then home'}" for i in range(200)]
    score = toxicity.fit(texts, [int(i % 4 == 0) for i in range(200)]).scorer()
    assert score(". ".join(f"we saw {i} birds" for i in range(50_000)))[0] < 0.1
    assert score("." * 50_000)[0] == score(None)[0] == 0
    once, twice = score("you grobnak"), score("you grobnak. you  grobnak")
    assert once[0] == twice[0] > 0.7 and len(twice[1]) == 2


def test_known_formats_match_plain_patterns(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def spans(text):
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(digits[::-1])) % 10 == 0
                if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                        "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                    yield m.start(), list(plain).index(kind), m.end()

    rng = np.random.default_rng(8)
    parts = ["a.b@c.d", "%e@f.gg-", "@", ".", "+1 (555) 555-0100", "4111 1111 1111 1111", "10.0.0.1.2.3.4", "256.1.1.1", "🙂", " ", "x", "7", "-"]
    texts = ODD + ["".join(rng.choice(parts, n)) for n in rng.integers(1, 15, 300)]
    rows = identifiers.find_identifiers(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = [tuple(s) for s in r.spans if s.kind < len(plain)]
        assert found == sorted(spans(texts[r.doc_id] or "")), texts[r.doc_id]


def test_context_finds_identifiers_of_unknown_format(spark):
    texts = [f"please write to ann{i}@example.org today" for i in range(5)]
    texts += ["please write to member-77x today", "we counted about 500 birds", None]
    docs = table(spark, texts)
    rows = {r.doc_id: r.text for r in identifiers.redact_identifiers(docs).collect()}
    assert rows[0] == "please write to [EMAIL] today"
    assert rows[5] == "please write to [CONTEXT] today"
    assert rows[6] == texts[6] and rows[7] is None


def test_license_rules(spark):
    cases = {
        "Released under the MIT License.": (["mit"], ["mit"]),
        "GNU Lesser General Public License, version 3": (["gpl"], ["lgpl"]),
        "Licensed under CC BY-NC 4.0.": ([], ["cc-by-nc"]),
        "The licensed premises of the public house": ([], []),
        "mit license mit license": (["mit", "mit"], ["mit", "mit"]),
    }
    rows = {r.doc_id: r for r in licenses.scan_licenses(table(spark, [*cases, *ODD])).collect()}
    for i, (phrases, labels) in enumerate(cases.values()):
        assert [p.label for p in rows[i].phrases] == phrases
        assert [d.label for d in rows[i].detections] == labels
    assert rows[4].phrases[1].start == 2 and rows[len(cases)].n_words == 0


def test_found_identifiers_lead_to_further_ones(spark):
    # Made-up people and numbers.  Only the addresses have a known format.
    texts = [f"please contact ann{i}@example.org today" for i in range(6)]
    texts += [f"please contact KX{i}7 today" for i in range(3)]
    texts += [f"her staff number KX{i}7 was noted" for i in range(3)] + ["his staff number QQ-81 was noted"]
    texts += [f"Member: eve{i}@example.org" for i in range(3)] + ["Member: 5531\nof 12 days"]
    texts += ["Email: bob@example.org", "we counted about 500 birds", "it lasted 12 days"]
    found = identifiers.redact_identifiers(table(spark, texts))
    rows = [r.text for r in found.orderBy("doc_id").collect()]
    assert rows[6] == "please contact [CONTEXT] today"
    assert rows[12] == "his staff number [CONTEXT] was noted"
    assert rows[16] == "Member: [CONTEXT]\nof 12 days"
    assert rows[17:] == ["Email: [EMAIL]", *texts[18:]]


def test_helper_columns_keep_out_of_the_way(spark):
    docs = spark.sql(
        "SELECT id AS doc_id, concat_ws(' ', array_repeat(concat('w', id % 3), 9)) AS text, 'web' AS source, "
        "concat('k', id) AS _key, id AS _shard, 2 * id AS _place, map('a', id) AS __tags FROM range(12)"
    )
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r._key, r["__tags"]["a"]) for r in kept.collect()) == [(i, f"k{i}", i) for i in range(3)]
    mix = mixing.mixed_documents(docs, mixing.mix_sources(docs))
    assert mix.columns == docs.columns
    assert {(r.doc_id, r._key, r._shard, r._place) for r in mix.collect()} == {(i, f"k{i}", i, 2 * i) for i in range(12)}


def test_toxicity_sample_has_one_row_for_each_id(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "b")] * 500 + [(1, "a"), (2, None), (3, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "fit", lambda texts, marks: list(zip(texts, marks)))
    assert toxicity.fit_on_sample(docs, labels) == [("a", 1), (None, 0), ("c", 0)]


def test_redaction_equals_plain_slicing(spark):
    rng, kinds = np.random.default_rng(8), identifiers.KINDS
    cases = []
    for n in [0, 1, 5, 63, 64, 65, 200, 700]:
        text = "".join(rng.choice(list("ab ü🙂\n"), 3000))
        starts = sorted(int(x) for x in rng.integers(0, 2990, n))
        cases.append((text, sorted((a, int(rng.integers(5)), a + int(rng.integers(1, 10))) for a in starts)))
    schema = "text string, spans array<struct<start: int, kind: int, end: int>>"
    rows = spark.createDataFrame(cases, schema).select("text", "spans", identifiers.redacted(F.col("text"), F.col("spans")).alias("clean"))
    for text, spans, clean in rows.collect():
        expected, at = "", 0
        for start, kind, end in spans:
            if start >= at:
                expected += text[at:start] + f"[{kinds[kind].upper()}]"
            at = max(at, end)
        assert clean == expected + text[at:]


def test_identifiers_of_a_very_long_text(spark):
    text = "call +49 30 1234567 or write to a1@example.org, item 77 " * 20_000
    docs = spark.createDataFrame([(1, text, "x", "y")], "_id long, _text string, other_id string, spans string")
    began = time.perf_counter()
    row = identifiers.redact_identifiers(docs, id_col="_id", text_col="_text").first()
    assert row._text.count("[PHONE]") == row._text.count("[EMAIL]") == 20_000
    assert (row.other_id, row.spans) == ("x", "y")
    assert time.perf_counter() - began < 60


@pytest.mark.parametrize("text, label", [
    ("GPL v2", "gpl"), ("LGPL", "lgpl"), ("released under GPLv3", "gpl"), ("AGPL-3.0", "agpl"), ("MPL 2.0", "mpl"),
    ("Apache 2.0", "apache"), ("under the MIT", "mit"), ("SPDX-License-Identifier: BSD-3-Clause", "bsd"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
])
def test_license_abbreviations_tags_and_notices(text, label):
    words = batches.words_of(f"see also {text}, and more")
    assert {d[2] for d in licenses.detect(words, licenses.signature_rules())} == {label}


def test_license_detections_equal_every_rule_tried_on_every_text():
    rng, rules = np.random.default_rng(5), licenses.signature_rules()
    pieces = [
        "licensed under the", "released under", "gnu", "lesser", "general public license", "version 2", "gpl", "gplv3", "mit",
        "license", "apache", "2 0", "cc by nc", "sa", "4 0", "all rights reserved", "bsd 3 clause", "ünder", "spdx license identifier",
    ]
    for _ in range(300):
        text = " ".join(rng.choice(pieces, rng.integers(0, 14)))
        found = []
        for rule in rules:
            for m in rule.pattern.finditer(text.encode()):
                first = len(text.encode()[: m.start()].split())
                found.append((first, first + len(m[0].split()), rule.label, rule.priority, m.start() - m.end(), m.start(), m.end()))
        kept = []
        for hit in sorted(set(found), key=lambda h: (-h[3], h[4], h[5], h[6], h[2])):
            if not any(k[0] <= hit[0] and hit[1] <= k[1] or hit[0] <= k[0] and k[1] <= hit[1] for k in kept):
                kept.append(hit)
        assert licenses.detect(batches.words_of(text), rules) == sorted(k[:4] for k in kept), text


def test_license_detection_takes_time_in_proportion_to_the_text():
    words = batches.words_of("licensed under the gnu general public license version 2 and " * 50_000)
    began = time.perf_counter()
    assert len(licenses.detect(words, licenses.signature_rules())) == 50_000
    assert time.perf_counter() - began < 20


def test_empty_tables(spark, folder):
    empty = spark.createDataFrame([], SCHEMA)
    ranks = packing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    assert packing.pack_documents(empty, ranks).count() == 0
    assert token_counts.count_tokens(empty, {"a": -1.0}).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert identifiers.find_identifiers(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    assert likelihood.score_documents(empty, likelihood.fit_network(empty, frequent=4, rare=2)).count() == 0
    model = toxicity.fit_on_sample(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(empty, model).count() == 0
