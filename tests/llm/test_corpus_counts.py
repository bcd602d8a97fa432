"""Collocations, source audit and window packing against brute-force versions, on small made-up texts with odd rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlab.llm.collocations import find_collocations
from cohortlab.llm.divergence import KSquaredTree, audit_sources
from cohortlab.llm.language import fit_language_model, identify_language
from cohortlab.llm.packing import encoder
from cohortlab.llm.quotient import Layout, counted, read_filter, write_filter
from cohortlab.llm.windows import concatenate_and_cut, joined_windows

SCHEMA = "doc_id long, text string, lang string, source string, n long, p long, phrase string"


def texts(seed: int, n: int) -> list[str | None]:
    """Random texts over few words, some shouted, with marks, tabs and other white space."""
    chance = random.Random(seed)
    words = ["new", "york", "New", "of", "the", "ÉTÉ", "été", "a b", "x1", "don't", "日本", "z\x00z", "\x1f"]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "\x0b", "? "]
    made = ["".join(chance.choice(words[: chance.choice([4, 13])]) + chance.choice(ends) for _ in range(chance.randint(0, 60))) for _ in range(n)]
    return [*made, None, "", " \t ", made[0], made[0], "the new york " * 3000]


def rows(seed: int, n: int) -> list[tuple]:
    chance = random.Random(seed)
    langs, sources = [None, "", "en", "en", "en", "de"], [None, "", "s1", "s2", "s3", "s4", "é"]
    made = [(i, text, chance.choice(langs), chance.choice(sources), 1, 2, "x") for i, text in enumerate(texts(seed, n))]
    return [*made, (len(made), "...", "xx", "only", 1, 2, "x"), (len(made) + 1, None, "xx", "other", 1, 2, "x")]


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def collocations_by_hand(table: list[tuple], min_count: int, most: int) -> list[tuple]:
    total, counts = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in table:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[at : at + size]) for size in range(1, 5) for at in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        outer = Counter()
        for phrase, a in own.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    outer[phrase[at : at + size]] = max(outer[phrase[at : at + size]], a)
        scored = []
        for phrase, a in own.items():
            if len(phrase) > 1 and a >= min_count and 100 * outer[phrase] < 80 * a:
                score, k = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize(("min_count", "most"), [(5, 2000), (3, 7)])
def test_collocations_match_brute_force(spark, min_count, most):
    table = rows(1, 120)
    found = find_collocations(spark.createDataFrame(table, SCHEMA).repartition(4), min_count=min_count, most=most)
    expected = collocations_by_hand(table, min_count, most)
    assert len(expected) > 10
    assert sorted(map(tuple, found.collect())) == expected


def test_collocations_of_an_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize(("words", "id_bits"), [(2, 1), (2, 17), (3, 9), (3, 30), (4, 5), (4, 32)])
def test_filters_keep_every_phrase_and_count(words, id_bits):
    chance = np.random.default_rng(words * id_bits)
    ids = chance.integers(0, 1 << min(id_bits, 62), (3000, words)) >> chance.integers(0, id_bits, (3000, words))
    ids[:400] = ids[0]
    layout = Layout(words, id_bits)
    high, low, counts = counted(*layout.permuted(list(ids.T)), None, layout.low, layout.high)
    bits = min(2, layout.high)
    parts = (high >> np.uint64(layout.high - bits)).astype(int)
    found = Counter()
    for part in set(parts):
        own = parts == part
        again = read_filter(write_filter(high[own], low[own], counts[own], layout, bits), layout, part, bits)
        found.update(dict(zip(map(tuple, layout.phrases(*again[:2]).tolist()), again[2].tolist(), strict=True)))
    assert found == Counter(map(tuple, ids.tolist()))


def audit_by_hand(table: list[tuple], min_docs: int, top_terms: int) -> list[tuple]:
    docs, counts, whole, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in table:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded(text))
        groups[lang or ""].add(source or "")
        docs[lang or ""].update(set(terms))
        whole[lang or ""].update(terms)
        counts[lang or "", source or ""].update(terms)
    found = []
    for lang, sources in groups.items():
        kept = [term for term, n in docs[lang].items() if n >= min_docs]

        def shares(own, kept=kept):
            total = sum(own[term] for term in kept)
            return {term: 1 + 10**9 * (own[term] + 2) // (total + 2 * len(kept)) for term in kept}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        q, p = shares(whole[lang]), {source: shares(counts[lang, source]) for source in sources}
        for source in sources:
            own = p[source]
            pairs = sorted((-sum(differ(own[term], p[other][term]) for term in kept), other.encode()) for other in sources - {source})
            terms = sorted((-differ(own[term], q[term]), term.encode()) for term in kept if counts[lang, source][term] and own[term] > q[term])
            for part, items in (("pair", pairs), ("term", terms[:top_terms])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize(("tile_groups", "tile_terms"), [(64, 1024), (2, 3)])
def test_source_audit_matches_brute_force(spark, tile_groups, tile_terms):
    table = rows(2, 150)
    found = audit_sources(spark.createDataFrame(table, SCHEMA).repartition(3), min_docs=4, top_terms=3, tile_groups=tile_groups, tile_terms=tile_terms)
    assert sorted(map(tuple, found.collect())) == audit_by_hand(table, 4, 3)


def test_source_audit_of_an_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tree_finds_what_either_row_holds():
    cells = np.random.default_rng(3).random((13, 30)) < 0.07
    empty, places = KSquaredTree(*np.nonzero(cells), 5).pairs(range(13), range(13))
    seen = set(zip(*(place.tolist() for place in places), strict=True))
    for one in range(13):
        for other in range(one + 1, 13):
            either = np.flatnonzero(cells[one] | cells[other])
            assert {column for left, right, column in seen if (left, right) == (one, other)} >= set(either.tolist())
            assert empty[one, other] == 32 - len(either)


def test_windows_hold_every_id_once_without_padding(spark):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    table = rows(4, 60)
    pieces = concatenate_and_cut(spark.createDataFrame(table, SCHEMA).repartition(5), capacity=64, with_ids=True)
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces.collect():
        assert (piece.length, piece.ids_crc32) == (len(piece.ids), zlib.crc32(np.array(piece.ids, "<u4").tobytes()))
        documents[piece.doc_id].append((piece.start, piece.doc_tokens, piece.ids))
        sequences[piece.sequence_id].append((piece.offset, piece.ids))
    for doc_id, text, *_ in table:
        ids = [*vocabulary.encode(text or "", add_special_tokens=False).ids, 0]
        assert [token for *_, own in sorted(documents[doc_id]) for token in own] == ids
        assert {size for _, size, _ in documents[doc_id]} == {len(ids)}
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(len(own) for _, own in parts[:at]) for at in range(len(parts))]
    lengths = Counter(sum(len(own) for _, own in parts) for parts in sequences.values())
    assert all(length in (1, 2, 4, 8, 16, 32, 64) and (n == 1 or length == 64) for length, n in lengths.items())
    joined = {row.sequence_id: row.ids for row in joined_windows(pieces, capacity=64).collect()}
    assert joined == {number: [token for _, own in parts for token in own] for number, parts in sequences.items()}


def test_windows_of_an_empty_table(spark):
    assert concatenate_and_cut(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fast_token_ids_equal_those_of_the_vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary, encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), encoder(folder)
    chance = random.Random(5)
    parts = ["a", "B", " ", "  ", "\n", "\t", "'s", "'LL", "é", "ß", "日本", "1", "²", ".", "!!", "<|endoftext|>", "\x00", "\x1c", "\x85", "👍", "\r\n", "ſ", "é", "　"]
    for _ in range(5000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 14)))
        assert encode(text) == vocabulary.encode(text, add_special_tokens=False).ids
    assert len(encode("a" + " " * 1_000_000 + "b")) == 1_000_001


def test_language_without_labels(spark):
    unlabelled = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    for docs, expected in ((unlabelled, [(1, "und", 0.0), (2, "und", 0.0)]), (unlabelled.limit(0), [])):
        assert sorted(map(tuple, identify_language(docs, fit_language_model(docs)).collect())) == expected
