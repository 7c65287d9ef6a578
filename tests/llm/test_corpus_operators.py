"""Corpus operators against plain Python versions of the same rules, on small made-up documents."""

import collections
import itertools
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from corpus_rows import LONG, ODD, frame, prose
from pyspark.sql import functions as F

from tessera.llm import (
    byte_bpe,
    byte_network,
    components as component_search,
    decontamination,
    licenses,
    personal_data,
    range_coder,
    repeats,
    repetition,
    similarity_join,
    token_files,
    toxicity,
)
from tessera.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def both(spark):
    """The odd rows, and the same table without rows."""
    docs = frame(spark, ODD)
    return docs, docs.limit(0)


def test_repetition_measures_match_counting(spark):
    rows = [(101, "a b c d e f a b c d e\nq\nq\n q"), (102, "x y " * 30), *ODD[:4]]
    found = {r.doc_id: r for r in repetition.quality_rules(frame(spark, rows)).collect()}
    for number, text in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        assert (found[number].n_words, found[number].word_chars, found[number].n_repeat_words) == (
            len(words), sum(map(len, words)), len(covered))
    assert found[101].n_dup_lines == 1 and found[102].base_failed and not found[101].kept


def test_encoding_equals_the_tokenizer_and_decodes_exactly(spark):
    ranks = byte_bpe.read_ranks()
    encode, _ = byte_bpe._codec(ranks)
    for text in ["", "a  b\n\n c", "don't  stop   ", LONG[:3000], "  x y é" * 40]:
        assert byte_bpe.encode_tree(text, encode, leaf=7) == encode(text)
    docs, empty = both(spark)
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect():
        assert len(row.ids) == 4 * row.n_tokens
        assert bytes(row.decoded).decode() in {text or "" for number, text in ODD if number == row.doc_id}
    assert byte_bpe.encode_texts(empty, ranks).count() == 0


def test_range_coder_round_trip_and_damage():
    draw = np.random.default_rng(5)
    for ids in (np.zeros(0, int), np.array([65535]), draw.integers(0, 65536, 9000), np.tile([3, 1, 4, 1, 5], 2000)):
        blocks, checksums = range_coder.encode(ids)
        assert (range_coder.decode(blocks, checksums, len(ids)) == ids).all()
    with pytest.raises(ValueError, match="checksum"):
        range_coder.decode([blocks[0][:-8] + b"damaged!", *blocks[1:]], [c ^ 1 for c in checksums], len(ids))


def test_coded_blocks_keep_their_format():
    step = np.arange(5000)
    ids = step ** 2 % 1009 * (step % 7)
    blocks, _ = range_coder.encode(ids)
    assert ([len(block) for block in blocks], zlib.crc32(b"".join(blocks))) == ([2840, 2856, 1388], 751922618)


def test_words_encoded_together_get_the_ids_of_whole_texts():
    encoder = token_files.WordEncoder(token_files.read_tokenizer())
    texts = ["the quick brown fox", "İstanbul Größe ΣΑΣ naïve ǅ ﬁn", "x1y it's Straße, 日本語 テスト ไทย", "K\u0301 e\u0301te \u0301a ªº ⅷ", "", "zz " * 9]
    for some in (texts, texts[:1], texts[2:], [*texts, "neue Wörter"]):
        ids, lengths = encoder.encode([text.encode() for text in some])
        whole = [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID] for text in some]
        assert ids.tolist() == [number for each in whole for number in each]
        assert lengths.tolist() == [len(each) for each in whole]


def test_token_files_hold_all_documents_in_order(spark, scratch):
    definition = token_files.read_tokenizer()
    for name, docs in zip(("odd", "none"), both(spark)):
        token_files.write_tokens(docs, f"{scratch}/{name}", definition)
        rows = sorted(token_files.read_tokens(spark, f"{scratch}/{name}").collect(), key=lambda r: r.start)
        assert len(rows) == docs.count()
        assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
        assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))
    encoder = token_files.WordEncoder(definition)
    for text in ["It's A Test,  really\nÉté 42!", "<|endoftext|> x", "ABC***Def,g 'S's x'LL ''T a…,b",
                 "H\u0331 h\u0331 K\u0301k\u0301 =\u0338 <\u0338a\u0338", "a1B2,3c ΣΑΣ.İ\x1f!"]:
        ids, lengths = encoder.encode([text.encode()])
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [token_files.END_ID]
        assert lengths.tolist() == [len(ids)]


def test_personal_data_matches_the_plain_patterns(spark):
    # Made-up addresses and numbers.
    text = "mail a.b@x.example.com_c@y.de, host 10.0.0.256 or 10.1.2.3 card 4111 1111 1111 1111 or 4111111111111112 é +1 (555) 010-9999"
    docs = frame(spark, [(101, text), *ODD])
    model = personal_data.fit_spans(docs)
    found = [r for r in personal_data.find_personal_data(docs, model).collect() if r.doc_id == 101][0]
    cut = {kind: [text[s.start:s.end] for s in found[f"base_{kind}"]] for kind in personal_data.KINDS}
    assert cut == {"email": ["a.b@x.example.com", "_c@y.de"], "ip": ["10.1.2.3"], "card": ["4111 1111 1111 1111"],
                   "phone": ["+1 (555) 010-9999"]}
    masked = personal_data.mask_personal_data(docs, model)
    assert masked.columns == docs.columns and masked.count() == len(ODD) + 1
    assert masked.where("words = 0").first().text == (
        "mail <email><email>, host 10.0.0.256 or <ip> card <card> or 4111111111111112 é <phone>")
    assert personal_data.mask_personal_data(docs.limit(0), personal_data.fit_spans(docs.limit(0))).count() == 0


def test_votes_decide_on_wider_forms(spark):
    text = "phone (212) 555-0187, then order (012) 555-0187"  # made-up numbers
    docs = frame(spark, [(n, text) for n in range(20)])
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs)).first()
    assert [text[s.start:s.end] for s in found.all_phone] == ["(212) 555-0187"] and not found.base_phone


def test_decontamination_tolerates_substitutions(spark):
    item = prose(10, 40)
    changed = item.split()
    changed[5::6] = ["zzz"] * len(changed[5::6])
    rows = [(20, prose(11, 50) + " " + item), (21, " ".join(changed)), (22, prose(12, 300)), *ODD]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short one"), (4, item)], "item_id long, text string")
    docs = frame(spark, rows)
    found = {(r.doc_id, r.item, r.first_word) for r in decontamination.find_overlaps(docs, benchmark).collect()}
    assert found == {(20, 1, 50), (21, 1, 0)}
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_overlaps(docs.limit(0), benchmark).count() == 0


def test_decontamination_finds_all_substitutions_within_the_rule(spark):
    item, short = prose(21, 40).split(), prose(22, 12).split()
    texts = {(step, at): ["zzz" if i % step == at else w for i, w in enumerate(item)] for step in range(3, 8) for at in range(step)}
    texts |= {gone: ["zzz" if i in gone else w for i, w in enumerate(short)] for gone in itertools.combinations(range(12), 3)}
    docs = frame(spark, [(n, " ".join(words)) for n, words in enumerate(texts.values())])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item, r.first_word) for r in decontamination.find_overlaps(docs, benchmark).collect()}
    # With every third word replaced, only 8 of 12 words agree.
    assert found == {(n, 2 if len(key) == 3 else 1, 0) for n, key in enumerate(texts) if len(key) == 3 or key[0] > 3}


def test_license_notices(spark):
    notice = "licensed under the apache license -- version 2.0"
    docs = frame(spark, [(30, prose(13, 80) + "\n" + notice), (31, "under the terms of the house"), *ODD])
    known = licenses.templates(spark)
    assert [(r.doc_id, r.license, r.first_word) for r in licenses.find_licenses(docs, known).collect()] == [(30, "Apache-2.0", 80)]
    assert licenses.find_licenses(docs.limit(0), known).count() == licenses.find_licenses(docs, known.limit(0)).count() == 0


def test_usual_wordings_of_license_notices(spark):
    notices = {"This project is licensed under the MIT License.": {"MIT"}, "All text is licensed under CC BY 4.0": {"CC-BY-4.0"},
               "Photos are available under a CC BY-NC-SA 4.0 license": {"CC-BY-NC-SA-4.0"},
               "Distributed under the terms of the BSD 3-Clause license": {"BSD"},
               "The code is released under the Apache License 2.0": {"Apache-2.0"},
               "Licensed under the Mozilla Public License 2.0": {"MPL-2.0"}, "licensed under the GPLv3 license": {"GPL-3.0"},
               "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": {"LGPL"},
               "Licensed under the house rules of the library": set()}
    docs = frame(spark, [(n, f"{prose(30 + n, 20)}\n{text}\n{prose(60 + n, 20)}") for n, text in enumerate(notices)])
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs, licenses.templates(spark)).collect()}
    assert found == {(n, name) for n, names in enumerate(notices.values()) for name in names}


def test_repeated_passages_go(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 2000)
    shared = prose(14, 50)
    rows = [(40, prose(15, 11) + " " + shared), (41, shared + " " + prose(16, 7)), (42, prose(17, 90)),
            (43, "again and " * 40), *ODD]
    words = [WORD.findall(text or "") for _, text in rows]
    counts = collections.Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = collections.Counter()
    for (number, _), own in zip(rows, words):
        gone = {j for i in range(len(own) - 34) if counts[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[number, len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)] += 1
    docs = frame(spark, rows)
    assert collections.Counter((r[0], r[1], r[2], bytes(r[3]).decode()) for r in repeats.remove_repeats(docs).collect()) == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_similarity_classes_equal_all_pairs(spark):
    base = prose(18, 200).split()
    rows = [(50 + k, " ".join(base[:k * 9] + ["new"] + base[k * 9 + 1:])) for k in range(16)]
    rows += [(80, " ".join(base[:100])), (81, prose(19, 200)), *ODD]
    sets = [set(s.tolist()) for s in similarity_join.shingle_sets([(t or "").encode() for _, t in rows])]
    links = [sum(j != i and len(s & o) >= 0.8 * len(s | o) for j, o in enumerate(sets)) for i, s in enumerate(sets)]
    docs = frame(spark, rows)
    found = similarity_join.similarity_classes(docs).collect()
    assert len(found) == len(rows)
    assert {r.class_id for r in found if r.doc_id and 50 <= r.doc_id < 80} == {50}
    assert {r.doc_id: r.class_id for r in found if r.doc_id in (1, 2, 3, 80, 81)} == {1: 1, 2: 1, 3: 1, 80: 80, 81: 81}
    assert sorted((r.doc_id or 0, r.n_links) for r in found) == sorted((number or 0, n) for (number, _), n in zip(rows, links))
    kept = similarity_join.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.class_id for r in found})
    assert similarity_join.keep_one_of_each_class(docs.limit(0)).count() == 0


def test_variants_of_one_original_stay_one_class(spark, monkeypatch):
    # Each variant changes its own places of the original, so few variants are similar to each other.
    base, rows = prose(20, 400).split(), []
    for k in range(150):
        own, draw = list(base), np.random.default_rng(k)
        for at in draw.choice(80, 8 if k % 3 else 4, replace=False) * 5:
            own[at] = f"new{k}"
        rows.append((200 + k, " ".join(own)))
    rows.append((500, " ".join(base)))
    rows.append((501, " ".join(base)))
    sets = [set(s.tolist()) for s in similarity_join.shingle_sets([t.encode() for _, t in rows])]
    links = {n: {m for (m, _), o in zip(rows, sets) if m != n and len(s & o) >= 0.8 * len(s | o)} for (n, _), s in zip(rows, sets)}
    reached, ahead = set(), {200}
    while ahead:
        reached |= ahead
        ahead = set().union(*(links[n] for n in ahead)) - reached
    assert reached == set(links) and min(map(len, links.values())) < 75
    for size in (similarity_join.BLOCK_NODES, 40):
        monkeypatch.setattr(similarity_join, "BLOCK_NODES", size)
        found = similarity_join.similarity_classes(frame(spark, rows)).collect()
        assert {r.doc_id: r.n_links for r in found} == {n: len(own) for n, own in links.items()}
        assert {(r.class_id, r.class_size) for r in found} == {(200, len(rows))}
        assert [r.doc_id for r in similarity_join.keep_one_of_each_class(frame(spark, rows)).collect()] == [200]


def test_dense_groups_stay_apart_and_connect_by_neighbours(spark):
    # Two groups of near copies with 60 % in common, so that their nodes share many branches.
    common, rows = prose(24, 150).split(), []
    for k in range(120):
        own = common + prose(25 + k % 2, 50).split()
        own[k] = f"new{k}"
        rows.append((k, " ".join(own)))
    docs = frame(spark, rows)
    assert {(r.doc_id, r.class_id, r.class_size) for r in similarity_join.similarity_classes(docs).collect()} == {
        (k, k % 2, 60) for k in range(120)}
    assert {r.doc_id for r in similarity_join.keep_one_of_each_class(docs).collect()} == {0, 1}
    nodes = similarity_join._classes(docs, "doc_id", "text", count_links=False)[0]
    nodes = nodes.join(docs.select("doc_id", F.col("text").alias("_own")), "doc_id")
    crowded = nodes.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 12")
    labels = components(similarity_join._neighbours(nodes, crowded))
    # Few comparisons connect nearly all; what is left needs shorter prefixes.
    assert labels.groupBy("component").count().agg(F.max("count")).first()[0] > 40


def test_components_of_long_chains_take_few_rounds(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(component_search, "stored", lambda df: kept.append(df.localCheckpoint()) or kept[-1])
    names = random.Random(5).sample(range(1000), 400)
    chains = [names[:300], names[300:]]
    links = spark.createDataFrame([pair for chain in chains for pair in itertools.pairwise(chain)], "a long, b long")
    found = {(r.node, r.component) for r in components(links.coalesce(1)).collect()}
    assert found == {(name, min(chain)) for chain in chains for name in chain}
    # The links are kept once, the labels once a round.
    assert len(kept) <= 12, len(kept)


def test_fitting_on_many_texts_needs_little_memory():
    texts = [prose(k, 500).encode() for k in range(500)]
    tracemalloc.start()
    toxicity.fit(texts, [k % 2 for k in range(500)], steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20, peak >> 20


def test_classifiers_learn_on_held_out_texts(spark):
    def text(k: int) -> str:
        return prose(100 + k, 60) + (" vilebrute" if k % 3 == 0 else "") + (" @@## &&" * 12 if k % 4 == 0 else "") + prose(900 + k, 40)

    texts = [text(k).encode() for k in range(400)]
    toxic, good = [int(k % 3 == 0) for k in range(400)], [int(k % 4 != 0) for k in range(400)]
    model = toxicity.fit(texts[:300], toxic[:300])
    assert np.mean((model.scores(texts[300:]) >= 0.3) == np.array(toxic[300:])) > 0.95
    network = byte_network.fit(texts[:300], good[:300])
    assert np.mean((byte_network.probabilities(network, texts[300:]) >= 0.7) == np.array(good[300:])) > 0.95
    for docs in both(spark):
        for scored in (toxicity.score_toxicity(docs, model), byte_network.score_quality(docs, network)):
            rows = scored.collect()
            assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_models_without_labels(spark):
    docs = frame(spark, ODD)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("predicted = 1").count() == 0
    assert byte_network.score_quality(docs, byte_network.fit_quality(docs, labels)).count() == len(ODD)


def plain_overlap(text: str | None, item: str | None) -> bool:
    """Whether some alignment has 12 words in a row of which 9 agree."""
    here, there = (re.findall(r"[^\W_]+", (t or "").lower()) for t in (text, item))
    for start in range(-len(there) + 1, len(here)):
        low = max(-start, 0)
        same = [here[start + i] == there[i] for i in range(low, min(len(there), len(here) - start))]
        if any(sum(same[i:i + 12]) >= 9 for i in range(max(len(same) - 11, 1))):
            return True
    return False


def test_decontamination_equals_comparing_all_alignments(spark):
    draw, items, rows = np.random.default_rng(8), [prose(70 + k, 30).split() for k in range(6)], []
    for k in range(120):
        words, item = prose(200 + k, 40).split(), list(items[k % 6])
        for at in draw.choice(30, draw.integers(0, 16), replace=False):
            item[at] = "other"
        low = draw.integers(0, 18)
        rows.append((1000 + k, " ".join(words[:k % 9] + item[low:low + draw.integers(9, 30)] + words[9:])))
    benchmark = [(k, " ".join(item)) for k, item in enumerate(items)] + [(10, None), (11, "")]
    found = decontamination.find_overlaps(frame(spark, [*rows, (1, None)]), spark.createDataFrame(benchmark, "item_id long, text string"))
    want = {(number, item) for number, text in rows for item, other in benchmark if plain_overlap(text, other)}
    assert 30 < len(want) < 110 and {(r.doc_id, r.item) for r in found.collect()} == want


def test_a_long_benchmark_text(spark):
    book = prose(90, 100_000)
    words = book.split()
    docs = frame(spark, [(1, " ".join(words[70_000:70_050])), (2, prose(91, 500)), (3, book)])
    benchmark = spark.createDataFrame([(7, book)], "item_id long, text string")
    found = {(r.doc_id, r.first_word, r.equal_words) for r in decontamination.find_overlaps(docs, benchmark).collect()}
    assert found == {(1, -70_000, 50), (3, 0, 100_000)}


def test_personal_data_in_texts_full_of_numbers(spark):
    numbers, mails = " . ".join(map(str, range(100_000))), " ".join(f"u{k}@mail.example" for k in range(5000))  # made-up addresses
    docs = frame(spark, [(1, numbers), (2, mails)])
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.fit_spans(docs)).collect()}
    assert not found[1].base_card and [mails[s.start:s.end] for s in found[2].base_email] == mails.split()


def test_quality_of_a_text_does_not_depend_on_others(spark):
    texts = [prose(k, 3 + 17 * (k % 9)).encode()[:128 * (k % 5) or None] for k in range(90)]
    network = byte_network.fit(texts, [k % 2 for k in range(90)], epochs=2)
    scores = byte_network.probabilities(network, texts)
    assert (scores[::-1] == byte_network.probabilities(network, texts[::-1])).all()
    assert scores.tolist() == [byte_network.probabilities(network, [text])[0] for text in texts]
