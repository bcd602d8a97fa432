"""Corpus operators on small made-up texts: brute-force versions, round trips, held-out accuracy and odd rows."""

import gzip
import os
import random
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import order_minhash, passages
from cohortlab.llm.language import fit_language_model, identify_language
from cohortlab.llm.licenses import find_licences, licence_signatures, phrase_signatures
from cohortlab.llm.mixing import budget_leaves, mix_sources
from cohortlab.llm.neighbours import nearest_neighbours
from cohortlab.llm.order_minhash import labelled_phrases, near_duplicate_classes, similarity, sketch
from cohortlab.llm.packing import SEPARATOR, encoder, pack_documents
from cohortlab.llm.quality import Ratios, judge_quality
from cohortlab.llm.url_filter import UrlRule, filter_urls
from cohortlab.llm.warc import mark_revisits, read_members, read_warc, sha1_base32, write_warc

DOCS = "doc_id long, text string"


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("aeiourtnsl") for _ in range(chance.randint(2, 9))) for _ in range(n))


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def test_licence_places_labels_and_suppression(spark):
    texts = ["Released under the MIT License. mit-license; MIT", None, "", "x " * 30_000 + "Apache License, Version 2.0", "ümit license"]
    phrases = phrase_signatures({"mit license": "mit", "apache license": "apache"})
    rows = find_licences(docs(spark, texts), phrases + licence_signatures()).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [8, 0, 0, 30_005, 2]
    named = [[(d.start, d.end) for d in r.detections if d.rule < 2] for r in rows]
    assert named == [[(3, 5), (5, 7)], [], [], [(30_000, 30_002)], []]
    first = {(d.name, d.suppressed) for d in rows[0].detections if d.start <= 3}
    assert ("mit grant", False) in first and ("mit license", True) in first


def test_licence_names_with_optional_beginnings(spark):
    full = {
        "sil open font license": "ofl-1.1",
        "perl artistic license": "artistic-2.0",
        "open data commons public domain dedication and license": "pddl-1.0",
        "bigscience openrail m license": "bigscience-rail",
        "released into the public domain": "public-domain",
        "dedicated to the public domain": "public-domain",
        "placed in the public domain": "public-domain",
    }
    rows = find_licences(docs(spark, [f"x {text} y {text}" for text in full]), licence_signatures()).orderBy("doc_id").collect()
    for row, (text, label) in zip(rows, full.items(), strict=True):
        size = len(text.split())
        places = {(d.start, d.end) for d in row.detections if d.label == label and not d.suppressed}
        assert places == {(1, 1 + size), (2 + size, 2 + 2 * size)}, text


def test_licences_without_their_names(spark):
    stated = {
        "Permission is hereby granted, free of charge": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl-1.1",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
        "Redistribution and use in source and binary forms, with or without modification": "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
        "you may not use this file except in compliance with the License.": "apache-2.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3.0",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
        "https://www.gnu.org/licenses/old-licenses/gpl-2.0.html": "gpl-2.0",
        "https://opensource.org/licenses/MIT": "mit",
    }
    rows = find_licences(docs(spark, list(stated)), licence_signatures()).orderBy("doc_id").collect()
    assert [{d.label for d in r.detections if not d.suppressed} for r in rows] == [{label} for label in stated.values()]


def test_budget_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 100), ("b", "off", 50)], "d string, s string, tokens long")
    got = {r.s: r.budget for r in budget_leaves(leaves, ["d", "s"], {("b", "off"): 0.0}, 120).collect()}
    assert got == pytest.approx({"x": 10, "y": 50, "z": 60, "off": 0})
    got = {r.s: r.budget for r in budget_leaves(leaves, ["d", "s"], {("a",): 3.0, ("b", "off"): 0.0}, 200).collect()}
    assert got == pytest.approx({"x": 10, "y": 100, "z": 90, "off": 0})


def test_mix_takes_whole_epochs_then_a_prefix(spark):
    rows = [(i, "w " * 10, "big" if i < 900 else None) for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("tokens", F.lit("mine"))
    mixed = mix_sources(frame, {"origin": F.col("source")}, {}, max_epochs=3)
    uses = Counter((r.origin, r.epoch) for r in mixed.collect())
    assert uses["unknown", 1] == uses["unknown", 2] == uses["unknown", 3] == 100
    assert 0 <= 700 - uses["big", 1] <= 1
    assert mix_sources(frame.limit(0), {"origin": F.col("source")}, {}).count() == 0


def test_near_duplicates_match_brute_force(spark):
    words = prose(1, 300).split()
    edited = [*words[:100], "changed", *words[101:]]
    texts = [" ".join(words), " ".join(edited), " ".join(words).upper() + "!", " ".join(words[150:] + words[:150]), prose(2, 300), None, "", "two words", "two words", "a " * 50]
    rows = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(spark, texts)).collect()}
    phrases = [labelled_phrases(t) for t in texts]
    for i, own in enumerate(phrases):
        for j in range(i):
            alike = len(own) and len(phrases[j]) and similarity(own, phrases[j]) >= 0.8
            assert (rows[i] == rows[j]) == bool(alike), (i, j)
    assert near_duplicate_classes(docs(spark, texts).limit(0)).count() == 0


def test_short_near_duplicates_share_a_sketch_value():
    missed = pairs = 0
    for seed in range(1200):
        chance = random.Random(seed)
        words = prose(seed, chance.randint(8, 25) if seed % 3 else chance.randint(100, 170)).split()
        for edited in (words[1:], words[:-2], [*words, *prose(-1 - seed, len(words) // 10 + 1).split()]):
            one, other = labelled_phrases(" ".join(words)), labelled_phrases(" ".join(edited))
            if similarity(one, other) >= 0.8:
                pairs += 1
                missed += not set(sketch(one).tolist()) & set(sketch(other).tolist())
    assert pairs > 2000 and missed <= pairs * 0.001


def test_short_near_duplicates_match_brute_force(spark):
    texts = []
    for size in range(8, 26):
        words = prose(100 + size, size).split()
        texts += [" ".join(words), " ".join([*words, "more"]), " ".join(words[: size // 2])]
    rows = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(spark, texts)).collect()}
    phrases = [labelled_phrases(t) for t in texts]
    for i, own in enumerate(phrases):
        for j in range(i):
            assert (rows[i] == rows[j]) == (similarity(own, phrases[j]) >= 0.8), (i, j)


def test_near_duplicates_in_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "BLOCK", 16)
    shared = prose(7, 300).split()
    texts = []
    for group in range(30):
        # groups share three quarters of their words, so they meet in buckets but are not alike; texts of a group are
        own = [*shared, *prose(200 + group, 100).split()]
        texts += [" ".join(own), " ".join([*own, *prose(300 + group, 12).split()])]
    rows = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(spark, texts)).collect()}
    phrases = [labelled_phrases(t) for t in texts]
    assert max(similarity(phrases[0], own) for own in phrases[2:]) < 0.8
    assert rows == {i: i - i % 2 for i in range(60)}


def test_possible_pairs_hold_every_similar_pair():
    texts = []
    for seed in range(40):
        words = prose(seed, random.Random(seed).randint(8, 400)).split()
        texts += [words, words[len(words) // 12 :], words[: len(words) * 5 // 6], words[len(words) // 3 :]]
    phrases = [labelled_phrases(" ".join(words)) for words in texts]
    every = np.arange(len(texts))
    sizes, outlines = np.array([len(own) for own in phrases]), [order_minhash.outline(own) for own in phrases]
    for sides in (every * 0, every % 2):
        found = {frozenset(pair) for pair in order_minhash.possible_pairs(sizes, outlines, every, sides, nearest=False)}
        alike = {frozenset((i, j)) for i in every for j in range(i) if similarity(phrases[i], phrases[j]) >= 0.8 and (sides[i] != sides[j] or not sides.any())}
        assert alike <= found and len(found) < 3 * len(alike)


def test_archive_round_trip_in_tiny_splits(spark, scratch):
    pages = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "u\r\nX: y", "é" * 5000), (5, "c", prose(3, 9000)), (6, "c", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = write_warc(mark_revisits(frame, "page_id", "html"), scratch).coalesce(1).persist()
    rows = {int(r.record_id): r for r in read_warc(manifest, scratch, split_bytes=700).collect()}
    assert len(rows) == 6
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {1: "2", 3: "6"}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), sha1_base32(payload))
        assert rows[i].payload is None if rows[i].record_type == "revisit" else bytes(rows[i].payload) == payload


def test_members_belong_to_the_range_they_start_in():
    records = [b"WARC/1.1\r\n" + os.urandom(size) for size in (10, 70_000, 0, 3000)]
    data = b"".join(map(gzip.compress, records))
    for size in (50, 999, 65_536):
        found = [r for start in range(0, len(data), size) for r in read_members(pa.PythonFile(pa.BufferReader(data)), start, start + size)]
        assert found == records


def test_quality_keeps_prose_of_every_script(spark):
    # made up for the test: ordinary prose, and the same text said three times over
    prose_by_script = [
        "भारत एक विशाल देश है जहाँ अनेक भाषाएँ बोली जाती हैं और हर राज्य की अपनी संस्कृति है। सुबह होते ही बाज़ार में लोग सब्ज़ियाँ और फल खरीदने निकलते हैं, "
        "जबकि बच्चे अपने विद्यालय की ओर चल पड़ते हैं। पिछले वर्ष की बारिश ने किसानों को राहत दी, लेकिन कुछ गाँवों में बाढ़ से नुकसान भी हुआ। सरकार ने नई सड़कें "
        "बनाने का वादा किया था, पर काम अभी अधूरा पड़ा है। शाम को बुज़ुर्ग पेड़ के नीचे बैठकर पुराने दिनों की कहानियाँ सुनाते हैं और चाय पीते हैं।",
        "இன்று காலை மழை பெய்ததால் சாலைகள் ஈரமாக இருந்தன, ஆனாலும் மக்கள் வேலைக்குச் சென்றார்கள். சந்தையில் காய்கறிகளின் விலை உயர்ந்துள்ளது என்று "
        "வியாபாரிகள் கூறினர். மாணவர்கள் தேர்வுக்குத் தயாராகி வருகிறார்கள்; ஆசிரியர்கள் அவர்களுக்கு உதவுகின்றனர்.",
        "Утром над городом стоял густой туман, и прохожие едва различали фонари вдоль набережной. Старый трамвай медленно поднимался в гору, "
        "а кондуктор рассказывал пассажирам о том, как раньше здесь шумел рынок.",
    ]
    rows = judge_quality(docs(spark, prose_by_script)).collect()
    assert all(row.kept for row in rows)
    high = [Ratios().verdict((" ".join([text] * 3)).encode(), 3 * len(text) + 2)[2] for text in prose_by_script]
    assert high == [False] * 3


def test_quality_measures_and_verdicts(spark):
    texts = [prose(1, 500), None, "", "a b", "one two three four five " * 40, "x\nx\n\n \ny # *", "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 ", k=9000))]
    rows = judge_quality(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows[:6]] == [True, False, False, False, False, False]
    assert (rows[4].n_repeat_words, rows[4].n_words) == (200, 200)
    assert (rows[5].n_words, rows[5].word_chars, rows[5].n_symbols, rows[5].n_dup_lines) == (5, 5, 2, 1)
    assert rows[6].ratio < 1.4


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 3000)
    shared = prose(9, 40)
    texts = [prose(1, 60) + " " + shared, shared + "\n" + prose(2, 50), prose(3, 34), prose(3, 34), "a " * 80, None, "", f"{prose(5, 30)} {prose(6, 40)}\t{prose(6, 40)}"]
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    rows = passages.remove_repeated_passages(docs(spark, texts)).orderBy("doc_id").collect()
    for row, own in zip(rows, words, strict=True):
        gone = {p for i in range(len(own) - 34) if count[tuple(own[i : i + 35])] > 1 for p in range(i, i + 35)}
        assert row.n_removed == len(gone) and (row.text or "").encode().split() == [w for i, w in enumerate(own) if i not in gone]
    assert rows[5].text is None


def test_passages_nested_in_longer_ones_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 60_000)
    chance = random.Random(4)
    source = [prose(i, 90).split() for i in range(6)] + [["a", "b"] * 60, ["a"] * 90]
    texts = []
    for _ in range(150):  # cuts of a few sources, one after the other, so that passages nest, overlap and adjoin
        cuts = [(own := chance.choice(source))[(at := chance.randrange(60)) : at + chance.randint(5, 90)] for _ in range(chance.randint(0, 5))]
        texts.append(" ".join(word for cut in cuts for word in [*cut, *(["own" + str(chance.random())] * chance.randint(0, 1))]))
    words = [t.encode().split() for t in texts]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for row, own in zip(passages.remove_repeated_passages(docs(spark, texts)).orderBy("doc_id").collect(), words, strict=True):
        gone = {p for i in range(len(own) - 34) if count[tuple(own[i : i + 35])] > 1 for p in range(i, i + 35)}
        assert row.text.encode().split() == [w for i, w in enumerate(own) if i not in gone]


def test_neighbours_match_brute_force(spark):
    chance = np.random.default_rng(3)
    vectors = [v.tolist() for v in chance.normal(size=(700, 8))]
    vectors[5] = vectors[6] = vectors[7]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0] * 3]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 7 == 0, k=5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    matrix = np.array(vectors)
    for query in range(0, 700, 7):
        scores = np.einsum("d,nd->n", matrix[query], matrix)
        best = [int(i) for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        assert [i for _, i in sorted(got[query])] == best
    assert len(got) == 100


def test_packed_pieces_rebuild_every_document(spark):
    texts = [prose(i, 10 + 40 * i) for i in range(30)] + [None, "", "<|endoftext|> x", prose(99, 4000)]
    rows = pack_documents(docs(spark, texts), capacity=256, with_ids=True).collect()
    encode = encoder(os.environ["TOKENIZER_DIR"])
    for i, text in enumerate(texts):
        pieces = sorted((r.piece, r.start, r.ids, r.ids_crc32) for r in rows if r.doc_id == i)
        assert [x for p in pieces for x in p[2]] == [*encode(text or ""), SEPARATOR]
        assert all(len(p[2]) == 256 for p in pieces[1:])
        assert all(zlib.crc32(np.array(p[2], "<u4").tobytes()) == p[3] for p in pieces)
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert fill.get(r.sequence_id, 0) == r.offset
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 256 and len(fill) <= -(-sum(fill.values()) // 256) + 1


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ßöüäijkl"}
    make = lambda lang, seed: " ".join("".join(random.Random(f"{lang}{seed}{i}").choices(letters[lang], k=5)) for i in range(30))
    known = spark.createDataFrame([(make(x, i), x) for x in letters for i in range(40)] + [("text", None), (None, "aa")], "text string, lang string")
    model = fit_language_model(known)
    texts = [make(x, i) for x in letters for i in range(100, 120)] + [None, "", "12 !", "ab " * 100_000]
    got = [r.lang_pred for r in identify_language(docs(spark, texts), model).orderBy("doc_id").collect()]
    assert got == ["aa"] * 20 + ["bb"] * 20 + ["cc"] * 20 + ["und"] * 3 + ["aa"]


def test_url_rules_longest_match(spark):
    rules = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block")]
    urls = ["http://M.Example.ORG/es/1?q", "https://example.org/en/17#x", "http://example.org/en/2", "http://example.org", "notexample.org/es/", None, "x://badexample.org/es/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = filter_urls(frame, rules, default="block").orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.org/es/", "example.org/en/1", "org/", None, None, None, "org/"]
    assert (rows[0].host, rows[0].path, rows[3].verdict, rows[4].host) == ("m.example.org", "/es/1", "block", "")


def test_jobs_import_without_a_session():
    subprocess.run([sys.executable, "-c", "import cohortlab.llm.jobs"], check=True)


def test_all_texts_of_a_crowded_bucket_meet_those_of_other_classes(spark):
    from cohortlab.llm.order_minhash import BLOCK, SIMILARITY, meeting_groups

    # one class of many texts, several small ones and single texts, all in one bucket; and a bucket of one class
    texts = [(i, 0 if i < 2 * BLOCK else i // 3 if i < 3 * BLOCK else i, 20 + i * 7 % 90) for i in range(4 * BLOCK)]
    rows = [(1, *text) for text in texts] + [(2, i, 0, 50) for i in range(5)]
    groups = {}
    for row in meeting_groups(spark.createDataFrame(rows, "bucket long, id long, class long, size long")).collect():
        groups.setdefault((row.bucket, row.one, row.other), []).append((row.id, row.side))
    assert {bucket for bucket, _, _ in groups} == {1}
    met = set()
    for members in groups.values():
        sides = len({side for _, side in members})
        met |= {(a, b) for a, one in members for b, other in members if a < b and (sides == 1 or one != other)}
    possible = {(a[0], b[0]) for a in texts for b in texts if a[0] < b[0] and a[1] != b[1] and min(a[2], b[2]) >= SIMILARITY * max(a[2], b[2])}
    assert possible <= met


def test_a_class_is_linked_through_any_of_its_texts(spark):
    from cohortlab.llm.order_minhash import near_duplicate_classes

    # Texts made up for the test: each differs from the one before in a few words, the first and last in many.
    words = [f"w{i}" for i in range(400)]
    rows = []
    for step in range(12):
        rows.append((100 - step, " ".join([f"x{i}" for i in range(step * 25)] + words[step * 25 :])))
    classes = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.class_id for row in classes} == {89}


def test_texts_that_share_many_buckets_meet_once(spark):
    from cohortlab.llm.order_minhash import merged_buckets

    # a large class and single texts around it agree on 30 sketch values; two other texts agree on one
    around = [(bucket, i, 0 if i < 40 else i, 50) for bucket in range(30) for i in range(60) if (i + bucket) % 5]
    rows = [*around, (99, 70, 70, 50), (99, 71, 71, 50), (98, 1, 0, 50), (98, 2, 0, 50)]
    buckets = {}
    for row in merged_buckets(spark.createDataFrame(rows, "bucket long, id long, class long, size long")).collect():
        buckets.setdefault(row.bucket, []).append(row.id)
    assert sorted(map(sorted, buckets.values())) == [list(range(60)), [70, 71]]


def test_buckets_merge_again_after_classes_have_joined(spark):
    from cohortlab.llm.order_minhash import merged_buckets

    def buckets(frame):
        found = {}
        for row in frame.collect():
            found.setdefault(row.bucket, []).append(row.id)
        return sorted(map(sorted, found.values()))

    # two large classes, each with single texts around it in 20 buckets; then both become one class
    rows = [(half * 20 + bucket, half * 100 + i, half * 100 + (0 if i < 40 else i)) for half in (0, 1) for bucket in range(20) for i in range(60) if (i + bucket) % 5]
    merged = merged_buckets(spark.createDataFrame(rows, "bucket long, id long, class long"))
    assert buckets(merged) == [list(range(60)), list(range(100, 160))]
    joined = merged.withColumn("class", F.when(F.col("class") == 100, 0).otherwise(F.col("class")))
    again = buckets(merged_buckets(joined))
    assert all(any(set(old) <= set(new) for new in again) for old in buckets(merged))
    assert sum(map(len, again)) == 120
