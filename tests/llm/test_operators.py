"""Corpus operators against plain-Python versions, on small made-up rows with odd ones among them."""

import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depradar.llm import decontaminate, fingerprints, language, licences, line_dedup, near_dedup, packing, pii, quality

DOCS = "doc_id long, text string, lang string, Score string, n_words string, id string"


def _words(rng, n, pool=400):
    return " ".join(f"w{rng.randrange(pool)}x" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared lines, and NULL, empty, tiny and very long texts."""
    rng = random.Random(5)
    texts = [_words(rng, rng.randrange(5, 120)) for _ in range(60)]
    base = _words(rng, 100).split()
    for k in range(12):
        copy = list(base)
        for _ in range(k):
            copy[rng.randrange(100)] = "edit"
        texts.append(" ".join(copy))
    line = "This line of text is shared by several documents, word for word."
    texts += [f"{_words(rng, 40)}\n{line}\n{_words(rng, 30)}" for _ in range(3)] + [f"{_words(rng, 60)}\n{line.replace('several', 'severa1')}"]
    texts += [None, "", " \n\t", "one", "One", "12 34 !!", texts[0], texts[0], "é" * 70_000 + " " + _words(rng, 90_000)]
    return [(i * 3, t, "xx" if i % 2 else None, "kept?", "7", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprints_keep_the_rightmost_minimum_and_the_match_guarantee():
    text = _words(random.Random(1), 200)
    found = fingerprints.winnow(text, gram=8, window=5)
    keys = fingerprints.winnow(text, gram=8, window=1)
    hashes = (keys >> np.uint64(32)).tolist()
    want = sorted({max(range(i, i + 5), key=lambda j: (-hashes[j], j)) for i in range(len(hashes) - 4)})
    assert fingerprints.positions(found).tolist() == want
    shared = text[300:312]
    other = fingerprints.winnow("q" * 40 + shared + "z" * 40, gram=8, window=5)
    assert set((found >> np.uint64(32)).tolist()) & set((other >> np.uint64(32)).tolist())
    assert fingerprints.encode(fingerprints.winnow(None)) == "" and fingerprints.likeness(found, found) == 1.0


def test_short_texts_share_entries_with_their_edited_copy():
    rng = random.Random(4)
    for n in range(46, 190):
        text, other = (_words(rng, 60)[:n] for _ in range(2))
        edited = text[: n - n // 2] + other[: n // 2]
        assert fingerprints.likeness(fingerprints.winnow(text), fingerprints.winnow(edited)) > 0


def test_texts_of_a_row_are_compared_by_fingerprint(spark, rows, docs, empty):
    pairs = docs.select("doc_id", "text", F.upper("text").alias("loud"), F.col("text").alias("same"), F.lit("kept").alias("near"))
    found = {r.doc_id: r for r in fingerprints.compare_texts(pairs, "text", ["loud", "same"]).collect()}
    assert len(found) == len(rows) and {r.near for r in found.values()} == {"kept"}
    for key, text, *_ in rows:
        own, loud = fingerprints.winnow(text), fingerprints.winnow(text and text.upper())
        r = found[key]
        assert (r.text_fingerprint, r.same_fingerprint, r.near_same) == (fingerprints.encode(own), r.text_fingerprint, 1.0)
        assert (r.loud_fingerprint, r.near_loud) == (fingerprints.encode(loud), fingerprints.likeness(own, loud))
    assert fingerprints.compare_texts(empty.select("text", "lang"), "text", ["lang"]).count() == 0


def test_near_duplicates_match_brute_force(spark, rows, docs, empty):
    sets = {}
    for key, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(spark, docs, shingle_words=2).collect()}
    assert found == {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert near_dedup.near_duplicates(spark, empty).count() == 0


def test_documents_without_an_id_outlast_near_duplicate_removal(spark):
    texts = [(1, _words(random.Random(1), 30)), (2, _words(random.Random(1), 30)), (None, _words(random.Random(2), 30))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()} == {1, None}


def test_blocks_of_large_groups_lose_no_link(spark, docs, monkeypatch):
    from depradar.llm import clusters

    want = sorted(near_dedup.near_duplicates(spark, docs, shingle_words=2).collect())
    monkeypatch.setattr(clusters, "BUCKET_ROWS", 3)
    monkeypatch.setattr(clusters, "FAMILY_BYTES", 2000)
    assert sorted(near_dedup.near_duplicates(spark, docs, shingle_words=2).collect()) == want


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_and_segments_match_brute_force():
    rng = random.Random(2)
    for _ in range(3000):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(3, 12)))
        b = list(a)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randrange(2)] = rng.choice(["", "a", "b"])
        b = "".join(b)
        for most in (0, 1, 2):
            near = _distance(a, b) <= most
            assert (line_dedup.edit_distance(a, b, most) <= most) == near
            if near and min(len(a), len(b)) > most:
                keys = [{(s[i:j], seed) for i, j, seed in line_dedup.probes(len(s), most)} for s in (a, b)]
                assert keys[0] & keys[1]


def test_repeated_lines_go_and_the_first_stays(spark, rows, docs, empty):
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark, docs).collect()}
    assert len(found) == len(rows)
    shared = [(k, t) for k, t, *_ in rows if t and "shared by" in t]
    assert found[shared[0][0]].text == shared[0][1]
    for key, text in shared[1:]:
        assert found[key].n_removed == 1 and found[key].text == "\n".join(x for x in text.split("\n") if "shared by" not in x)
    seen = set()
    for key, text, *_ in rows:
        if key not in dict(shared):
            again = text in seen and len(text) >= line_dedup.MIN_CHARS
            assert (found[key].text, found[key].n_removed) == (("", 1) if again else (text, 0))
            seen.add(text)
    assert found[0].Score == "kept?" and line_dedup.remove_repeated_lines(spark, empty).count() == 0


def test_texts_made_of_lines_from_several_documents_lose_them_all(spark):
    a, b, own = (_words(random.Random(i), 20) for i in range(3))
    texts = [f"{a}\nfirst", f"{b}\nsecond", f"{a}\n{b}\nthird", f"{a}\n{b}", f"{own}\n{own}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(spark, docs).collect()}
    assert found == {0: (texts[0], 0), 1: (texts[1], 0), 2: ("third", 2), 3: ("", 2), 4: (own, 1)}


def test_short_lines_and_copies_with_two_edits_are_repeats(spark):
    long, short = "Subscribe to our weekly letter for more of these stories.", "Share this page now."
    texts = [f"{long}\nfirst", f"{long.replace('weekly', 'weakly').replace('these', 'those')}\nsecond", f"{short}\nthird", f"{short}\nfourth"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark, docs).collect()}
    assert found == {0: texts[0], 1: "second", 2: texts[2], 3: "fourth"}


def test_benchmark_words_match_brute_force(spark, rows, docs, empty):
    long_text, short = rows[1][1].split(), rows[2][1].split()
    items = [(1, " ".join(long_text[:14]).upper()), (2, " ".join(short[1:4])), (3, None), (4, ""), (4, "?!"), (2, " ".join(short[1:4])), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = pattern.findall((text or "").lower())
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].update([] if item is None else [str(item)])
    want = {}
    for key, text, *_ in rows:
        w, hit, names = pattern.findall((text or "").lower()), set(), set()
        for window, items_ in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= items_
        want[key] = (len(w), len(hit), sorted(names))
    for block in (1000, 2):
        marked = decontaminate.mark_contamination(spark, docs, benchmark, block=block)
        assert {r.doc_id: (r.n_words, r.n_hit, sorted(r.hit_items)) for r in marked.collect()} == want
    left = decontaminate.cut_spans(marked).drop("n_words", "n_hit", "hit_spans", "hit_items")
    texts = {r.doc_id: r.text for r in left.collect()}
    assert all(texts[k] == t for k, t, *_ in rows if not want[k][1])
    assert all(len(pattern.findall(texts[k].lower())) == n - h for k, (n, h, _) in want.items() if h)
    assert decontaminate.mark_contamination(spark, docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate.mark_contamination(spark, empty, benchmark).count() == 0


def test_packed_pieces_hold_every_token_once(spark, rows, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(spark, packing.tokenized_pieces(spark, docs, path))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    total = 0
    for key, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[key], key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist() and sum(r.length for r in pieces) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
        assert all(r.length == 2048 for r in pieces[1:])
        total += len(ids)
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist() and sum(n for _, n in places) <= 2048
    assert len(by_sequence) <= -(-total // 2048) + 1
    assert packing.pack(spark, packing.tokenized_pieces(spark, empty, path)).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_to_every_capacity(rule):
    lengths = np.random.default_rng(3).integers(1, 70, 500)
    sequence, _ = packing.best_fit(lengths, (100, 4, 5000), (1.0, 0.5, 0.5), rule)
    for s in np.unique(sequence):
        held = lengths[sequence == s]
        assert held.sum() <= 100 and len(held) <= 4 and (held**2).sum() <= 5000


def test_markers_written_out_in_a_text_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoding, plain = packing.encoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for text in ("a<|endoftext|>b", " <|endoftext|> <|endoftext|", "<|endoftext|><|endoftext|>\n"):
        assert packing.token_ids(text, encoding)[:-1].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_languages_are_told_apart_on_held_out_text(spark, data_dir, docs, empty):
    table = spark.read.parquet(f"{data_dir}/documents.parquet")
    dictionaries = language.train_dictionaries(table.filter(language.fold(F.col("doc_id")) != 1))
    found = language.identify_languages(spark, table.filter(language.fold(F.col("doc_id")) == 1), dictionaries)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.text: (r.lang_pred, r.score) for r in language.identify_languages(spark, docs, dictionaries).collect()}
    assert odd[None] == odd[""] == odd["12 34 !!"] == ("und", 0.0)
    assert language.identify_languages(spark, empty, dictionaries).count() == 0


def test_quality_selection_rejects_bad_labelled_text(spark, data_dir, docs, empty):
    table, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    model = quality.fit(spark, table, good)
    scores = quality.with_weights(spark, table, model).select("doc_id", "log_weight", "sampling_key").cache()
    kept = scores.withColumn("kept", F.col("sampling_key") >= quality.selection_threshold(scores)).join(labels, "doc_id")
    share = {(r.quality, r.toxic): r.share for r in kept.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1, 0] > 0.95 and share[0, 0] < 0.1 and share[1, 1] < 0.5
    values = sorted((r.sampling_key for r in scores.collect()), reverse=True)
    assert all(quality.top_k_threshold(scores, "sampling_key", k) == values[k - 1] for k in (1, 17, 500))
    scores.unpersist()
    odd = {r.text: r.log_weight for r in quality.with_weights(spark, docs, model).collect()}
    assert odd[None] == odd[""] == 0.0
    assert quality.selection_threshold(quality.with_weights(spark, empty, quality.fit(spark, empty, good))) == float("-inf")


def test_licence_statements_are_found_and_confirmed(spark, docs, empty):
    # Made-up documents around the usual wording of licence notices.
    said = {1001: ("Released under the MIT License.", ["mit"]), 1002: ("All rights reserved.", ["reserved"]), 1003: ("Licensed under the Apache License, Version 2.0.", ["apache"])}
    more = spark.createDataFrame([(k, f"w1x w2x w3x\n{t}") for k, (t, _) in said.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.find_licences(spark, docs.select("doc_id", "text").union(more)).collect()}
    assert {k: found[k].licences for k in said} == {k: want for k, (_, want) in said.items()}
    assert all(not r.licences and r.n_statements == 0 for k, r in found.items() if k not in said)
    assert licences.find_licences(spark, empty).count() == 0


def test_licences_outside_the_families_are_unknown(spark, docs):
    # Notices of real licences; those of the last three stand in no wording that the classifier learns.
    said = {
        "Licensed under the Artistic License, Version 2.0": "unknown",
        "This work is licensed under CC BY-SA 4.0": "unknown",
        "GNU Affero General Public License, version 3": "unknown",
        "This project is MIT licensed.": "mit",
        "SPDX-License-Identifier: Apache-2.0": "apache",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
        "Licensed under the Academic Free License version 3.0": "unknown",
        "Licensed under the Microsoft Public License.": "unknown",
        "Released under the Open Software License 3.0": "unknown",
    }
    more = spark.createDataFrame([(-i, text) for i, text in enumerate(said, 1)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.find_licences(spark, docs.select("doc_id", "text").union(more)).collect()}
    assert {text: found[-i] for i, text in enumerate(said, 1)} == {text: [family] for text, family in said.items()}


# Made-up personal data for the test.
PRIVATE = ["jo.doe@mail.example.org", "+1 (974) 555-3436", "97.51.17.173", "4111 1111 1111 1111", "9807915762804490", "269b1cea08469b1cea08469b1cea0846", "Frau Anna Schmidt", "Mr. John Иванов"]


def test_surrogates_keep_type_and_stay_distinct(spark, docs):
    for value in PRIVATE:
        kind = pii.PATTERN.fullmatch(value).lastgroup
        new = pii.surrogate(kind, value, b"key")
        assert new != value and (len(new) == len(value) or kind in ("ip", "person"))
        assert pii.PATTERN.fullmatch(new).lastgroup == kind and new != pii.surrogate(kind, value, b"other")
    assert pii.surrogate("person", "Frau Anna Schmidt", b"key").split()[1] in pii.FEMALE
    for kind, values in {"ip": [f"10.0.{a}.{b}" for a in range(60) for b in range(60)], "card": [f"41111111111{a:05d}" for a in range(4000)]}.items():
        assert len({pii.surrogate(kind, v, b"key") for v in values}) == len(values)
    rows = spark.createDataFrame([(1, f"a {' b '.join(PRIVATE)} c"), (2, f"again {PRIVATE[0]}"), (3, None), (4, ""), (5, "nothing here")], "doc_id long, text string")
    found = {r.doc_id: r for r in pii.pseudonymise(rows, b"key").collect()}
    assert found[1].n_entities == len(PRIVATE) and not any(v in found[1].text for v in PRIVATE)
    assert found[2].text.split()[1] in found[1].text.split()
    assert [found[i].text for i in (3, 4, 5)] == [None, "", "nothing here"]


def test_names_without_a_title_get_the_same_surrogate():
    # Made-up names for the test.
    text = "Anna Schmidt called.\nFrau Anna Schmidt and Herr Weber met; Schmidt left, Weber and Anna stayed. Ana última, Schmidtstadt."
    new, n = pii.replace_entities(text, b"key")
    given, last = new.split()[:2]
    weber = new.split("Herr ")[1].split()[0]
    assert given in pii.FEMALE and last != "Schmidt" and weber != "Weber" and n == 6
    assert new == f"{given} {last} called.\nFrau {given} {last} and Herr {weber} met; {last} left, {weber} and {given} stayed. Ana última, Schmidtstadt."


def test_crowded_lines_meet_all_their_near_copies():
    rng = random.Random(6)

    def change(text):
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "x", "y"]) + text[at + rng.randrange(2) :]
        return text

    # Made-up templates whose lines differ at the end, at the beginning, around the middle, or in a few characters.
    templates = ["Copyright notice for the year {}", "{} is the name of this page here", "User {} has logged in at {}", "Page {}"]
    lines = [t.format(*(str(rng.randrange(10 ** rng.choice([2, 9]))) for _ in range(2))) for t in templates for _ in range(60)]
    lines = list(dict.fromkeys([*lines, *map(change, lines)]))
    near = line_dedup.near_lines([x.encode() for x in lines], 2)
    groups = line_dedup.candidate_groups(lines, 2, crowd=8)
    met = {(a, b) for g in groups for a in g.tolist() for b in g.tolist()}
    for i, line in enumerate(lines):
        want = [j for j, x in enumerate(lines) if line_dedup.edit_distance(line, x, 2) <= 2]
        assert near(i).tolist() == want and all((i, j) in met for j in want if j != i)


def test_lines_with_one_beginning_take_time_in_proportion():
    rng = random.Random(2)
    lines = [f"Copyright notice for the year {''.join(rng.choices('abcdefghij0123456789', k=24))}".encode() for _ in range(30_000)]
    begin = time.process_time()
    near = line_dedup.near_lines(lines, 2)
    assert all(near(i).tolist() == [i] for i in range(len(lines)))
    assert time.process_time() - begin < 120
