"""Every corpus operator against a plain statement of its rule, on small rows made up for the tests."""

import os
import re
import struct
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorwatch.llm import (fingerprints, language_id, near_duplicates, packing, personal_data, quality_rules,
                             repeated_bytes, repeated_sentences, tokens, url_filters)
from sensorwatch.llm.components import connected_components
from sensorwatch.llm.tables import from_row, with_row

WORDS = "amber basin cedar delta ember fjord grove haven islet jetty knoll ledge marsh notch orbit plain quarry ridge slope thorn".split()
SCHEMA = "doc_id long, text string"


def prose(seed, n):
    random = np.random.default_rng(seed)
    words = [WORDS[i] + WORDS[j] for i, j in random.integers(0, len(WORDS), (n, 2))]
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(words))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 400)
    return [(1, base), (2, base), (3, base.replace("amber", "umber", 1)), (4, prose(2, 300)), (5, None), (6, ""), (7, " \n\t"),
            (8, "two words"), (9, "é ü\x0bZ"), (10, "🙂 " * 50), (11, prose(3, 20) + " " + base[:900]), (12, "la " * 3000), (13, prose(4, 9000))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def components(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_connected_components(spark):
    random = np.random.default_rng(0)
    links = [(int(a), int(b)) for a, b in random.integers(0, 300, (220, 2))] + [(k, k + 1) for k in range(1000, 1060)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert got == components({n for x in real for n in x}, real)


def test_near_duplicate_groups(docs, rows, no_docs):
    def print_of(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = {d: print_of(t) for d, t in rows}
    want = components(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in got} == {d: (prints[d], want[d]) for d in prints}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_fingerprint_links_join_all_that_are_near(spark):
    random = np.random.default_rng(3)
    base = random.integers(-(1 << 63), 1 << 63, 40)
    prints = {int(b) for b in base}
    for b in base:
        for _ in range(12):
            flipped = int(b) % (1 << 64)
            for k in random.integers(0, 64, 2):
                flipped ^= 1 << int(k)
            prints.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    near = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = [(r["a"], r["b"]) for r in near_duplicates.fingerprint_links(df).collect()]
    assert components(prints, got) == components(prints, near)
    found = {(r["query"], r["found"]) for r in fingerprints.within_radius(df, df).collect() if r["query"] != r["found"]}
    assert found == {x for a, b in near for x in ((a, b), (b, a))}


def test_weighted_fingerprints(docs, rows, no_docs):
    def print_of(text):
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(w.encode(), 42) for w in words]
        votes, total = [0] * 64, sum(map(len, words))
        for i, w in enumerate(words):
            term = 42
            for h in hashes[i:i + 3]:
                term = xxhash.xxh64_intdigest(struct.pack("<Q", h), term)
            for k in range(64):
                votes[k] += len(w) * (term >> k & 1)
        return sum(1 << k for k in range(64) if 2 * votes[k] > total)

    got = {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in fingerprints.vote(docs, ["doc_id"], "text").collect()}
    assert got == {doc_id: print_of(text) for doc_id, text in rows}
    assert fingerprints.vote(no_docs, ["doc_id"], "text").count() == 0


def test_quality_counts_and_verdicts(spark, rows, no_docs):
    more = [(20, "a # b\nx y\n\nx y\n \n \n"), (21, " ".join(str(k % 9) for k in range(60))), (22, "LOUD NOISE " + prose(5, 40).upper()), (None, prose(6, 50))]
    docs = spark.createDataFrame(rows + more, SCHEMA)
    got = {r["doc_id"]: r for r in quality_rules.judged(docs).collect()}
    for doc_id, text in rows + more:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), doc_id
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert got[4]["kept"] and got[None]["kept"] and not got[22]["kept"] and not got[12]["kept"]
    assert quality_rules.judged(no_docs).count() == 0


def test_cascade_orders_rules_by_rejections(docs):
    order = quality_rules.cascade_order(quality_rules.measured(docs), {"never": "n_words < 0", "often": "n_words < 100"})
    assert order == ["often", "never"]


def test_stages_keep_columns_whatever_their_names(spark, docs):
    wide = docs.withColumns({"n_words": F.lit("x"), "row": F.lit(1), "n_removed": F.lit(None).cast("int"), "n_chars": F.lit(0).cast("long"), "kept": F.lit("y"), "a.b": F.lit(2)})
    for out in (quality_rules.keep_good(wide), near_duplicates.one_of_each_group(wide), personal_data.masked(wide),
                from_row(repeated_sentences.without_repeats(with_row(wide)), wide.columns)):
        assert out.columns == wide.columns
        assert {(r["n_words"], r["row"], r["kept"], r["a.b"]) for r in out.collect()} == {("x", 1, "y", 2)}
    kept = {r["doc_id"] for r in near_duplicates.one_of_each_group(docs).collect()}
    assert {1, 4} <= kept and not {2, 3} & kept


def test_repeated_passages_keep_their_first_occurrence(spark, rows):
    passage = prose(7, 60)
    docs = spark.createDataFrame([(1, f"Alone one. {passage} Alone two."), (2, f"Something else here. {passage} The end."), (3, None), (4, ""),
                                  (5, prose(8, 80)), (None, passage), (2, f"Something else here. {passage} The end.")], SCHEMA)
    got = {r["doc_id"]: r for r in repeated_sentences.without_repeats(docs).collect()}
    assert got[1]["n_removed"] == got[5]["n_removed"] == got[None]["n_removed"] == 0
    assert got[2]["text"] == "Something else here. " + passage.rsplit(".", 1)[1].strip() + " The end."
    assert got[3]["text"] is None and got[4]["text"] == ""
    for _, text in rows:
        assert "".join(repeated_sentences.sentences(text)) == (text or "")


def test_repeated_passages_go_to_their_last_short_sentence(spark):
    # Sentences of these numbers of words, made up for the test; the last three are too short for a span of their own.
    words = iter(prose(10, 400).replace(".", "").split())
    text = " ".join(" ".join(next(words) for _ in range(n)) + "." for n in (12, 15, 4, 10, 4))
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"Before it. {text} After it."), (4, "\n" + text)], SCHEMA).repartition(3)
    got = {r["doc_id"]: r["text"] for r in repeated_sentences.without_repeats(docs).collect()}
    assert got == {1: text, 2: "", 3: "Before it. After it.", 4: ""}


def test_repeated_runs_of_sentences_are_covered_whole():
    random = np.random.default_rng(11)
    for _ in range(200):
        sizes = random.integers(1, 15, 12).tolist()
        found = repeated_sentences.sentence_spans(["la " * n for n in sizes])
        assert len(found) == len({x[1:] for x in found})
        for i, j in combinations(range(13), 2):
            inside = {k for _, a, b in found if i <= a and b < j for k in range(a, b + 1)}
            assert inside == (set(range(i, j)) if j - i > 1 and sum(sizes[i:j]) >= 20 else set())


def test_packed_documents_hold_every_token_once(docs, rows, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    pieces = packing.token_pieces(docs, path).collect()
    for doc_id, text in rows:
        parts = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        assert np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist() == [*own.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p["length"] for p in parts[:-1]] == [4096] * (len(parts) - 1)
    placed = packing.packed_documents(docs, path).collect()
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"]) for r in placed) == sorted((p["doc_id"], p["piece"], p["start"], p["length"]) for p in pieces)
    sequences = {}
    for r in sorted(placed, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 4096 and len(sequences) <= -(-sum(sequences.values()) // 4096) + 1
    assert packing.packed_documents(no_docs, path).count() == 0


def test_groups_share_their_part_filled_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    lengths = np.random.default_rng(12).integers(1, 10, 2000).tolist()
    placed = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "id long, length long"), capacity=100).collect()
    assert sorted((r["id"], r["length"]) for r in placed) == list(enumerate(lengths))
    filled = Counter()
    for r in sorted(placed, key=lambda r: r["offset"]):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 100 and len(filled) == -(-sum(lengths) // 100)


def test_crossover_keeps_every_item_once():
    random = np.random.default_rng(2)
    lengths = random.integers(1, 60, 80).tolist()
    a, b = packing.put_best_fit([], list(range(80)), lengths, 100), [[i] for i in range(80)]
    for child in (packing.crossover(a, b, lengths, 100, random), packing.evolve(lengths, 100, [b], random)):
        assert sorted(i for x in child for i in x) == list(range(80)) and max(sum(lengths[i] for i in x) for x in child) <= 100


def test_language_of_held_out_texts(spark):
    # Invented words over different letters stand for three languages.
    random, letters = np.random.default_rng(4), {"aa": "abcdeilmn", "bb": "éèàoustrv", "cc": "ßüäghkwzn"}
    text = lambda lang, n: " ".join("".join(random.choice(list(letters[lang]), 5)) for _ in range(n))
    rows = [(k, text(lang, 30), lang) for k in range(300) for lang in [sorted(letters)[k % 3]]] + [(900, None, "aa"), (901, "12 ?!", "bb"), (902, text("cc", 9), None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    got = {r["doc_id"]: r for r in language_id.cross_checked(docs).collect()}
    held = [(got[d]["lang_pred"] == lang) for d, _, lang in rows[:300] if got[d]["held_out"]]
    assert len(held) > 30 and np.mean(held) > 0.95
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und" and got[902]["lang_pred"] == "cc"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in language_id.cross_checked(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_url_rules_and_verdicts(spark):
    urls = ["http://A.Example.ORG/es/1", "https://example.org/en/19?x=1", "https://example.org/en/2#top", "http://x.com/fr/", "http://x.com/de/9", "http://xcom/fr/",
            "http://b.net/fr/1", "org/es/", None, "", "http://notexample.org/es/", "http://org", "ftp://com/de/?a=1&b=2"]
    want = ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, None, None, "org/", None, "com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filters.judged_urls(pages).collect()}
    assert [got[k]["rule"] for k in range(len(urls))] == want
    assert all(got[k]["verdict"] == url_filters.RULES[w] for k, w in enumerate(want) if w) and {r["verdict"] for r in got.values()} <= {"allow", "block"}
    assert (got[0]["host"], got[0]["path"], got[8]["host"], got[12]["path"]) == ("a.example.org", "/es/1", "", "/de/")
    unruled = url_filters.judged_urls(pages.where("page_id in (6, 8)")).collect()
    assert {r["verdict"] for r in unruled} == {"allow"} and url_filters.judged_urls(pages.limit(0)).count() == 0


def test_repeated_bytes_match_brute_force(spark, rows, no_docs):
    more = [(30, "a" * 1000), (31, "a" * 199), (32, "xyz" * 100), (33, "ab" * 700 + "x" + "ab" * 300), (None, prose(2, 300)[:500])]
    docs = spark.createDataFrame(rows + more, SCHEMA).repartition(4)
    seen = Counter(b[i:i + 200] for _, t in rows + more for b in [(t or "").encode()] for i in range(len(b) - 199))
    got = {r["doc_id"]: r for r in repeated_bytes.without_repeated_bytes(docs).collect()}
    for doc_id, text in rows + more:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            gone[i:i + 200] |= seen[data[i:i + 200]] > 1
        r = got[doc_id]
        assert (r["n_bytes"], r["n_removed"], bytes(r["kept"])) == (len(data), gone.sum(), bytes(np.frombuffer(data, np.uint8)[~gone])), doc_id
        assert r["n_spans"] == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()
    assert repeated_bytes.without_repeated_bytes(no_docs).count() == 0


def test_personal_data_patterns():
    # Addresses and numbers made up for the test.
    cases = {
        "to a.b+c@mail.example.com, x@y or @z.org": [("email", 3, 25)],
        "a@b.c@d.e@f.gh": [("email", 0, 5), ("email", 6, 14)],
        "1.2.3.4 300.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.4": [("ip", 0, 7), ("ip", 18, 25), ("ip", 26, 33), ("ip", 34, 44)],
        "pay 4111 1111-1111 1111 or 4111111111111112": [("card", 4, 23)],
        "ring +1 (456) 555-2186. or +12 3": [("phone", 5, 22)],
        "9" * 50_000 + "@" * 3: [],
    }
    for text, want in cases.items():
        assert personal_data.pattern_spans(text) == want, text[:60]
    assert personal_data.masked_text("ring +1 (456) 555-2186!", [("phone", 5, 22), ("card", 6, 10)]) == "ring [PHONE]!"


def test_tagger_adds_numbers_without_country_code(spark):
    random = np.random.default_rng(6)
    number = lambda: f"({random.integers(200, 999)}) 555-{random.integers(1000, 9999)}"
    rows = [(k, f"{prose(k, 12)} +1 {number()} {prose(k + 500, 12)}") for k in range(250)] + [(1000 + k, prose(k, 30) + f" {k} ridge") for k in range(150)]
    docs = spark.createDataFrame(rows + [(5000, f"{prose(1, 40)} {number()} {prose(2, 9)}"), (5001, None), (5002, "")], SCHEMA)
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, personal_data.train_tagger(docs)).collect()}
    assert all(len(got[k]["base"]) == 1 for k in range(250))
    assert [s["kind"] for s in got[5000]["added"]] == ["phone"] and got[5000]["text"][got[5000]["added"][0]["start"]:].startswith("(")
    assert sum(len(got[1000 + k]["added"]) for k in range(150)) == 0 and got[5001]["base"] == []
    assert personal_data.train_tagger(docs.where("doc_id > 5000")) is None


def test_tagger_learns_from_rare_personal_data_and_counts_copies_once(spark):
    # Numbers made up for the test: one text in a thousand has any, and a third of the rows are copies of one text.
    rows = [(k, f"{prose(k, 6)} {k} ridge") for k in range(4000)] + [(k, "call +1 (456) 555-2186 now") for k in range(4000, 6000)]
    rows += [(k, f"{prose(k, 6)} +1 (456) 555-{k} {prose(k + 1, 6)}") for k in range(6000, 6006)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    texts = [r["text"] for r in personal_data.training_texts(docs, 50).collect()]
    assert len(texts) == len(set(texts)) == 57 and {t for _, t in rows[4000:]} <= set(texts)
    assert personal_data.train_tagger(docs, 50) is not None


def test_token_ids_round_trip(docs, rows, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        own = tokens.encoding(file.read())
    got = {r["doc_id"]: r for r in tokens.decode_ids(tokens.encode_texts(docs, path), path).collect()}
    for doc_id, text in rows:
        assert np.frombuffer(got[doc_id]["ids"], "<u4").tolist() == own.encode_ordinary(text or "")
        assert bytes(got[doc_id]["decoded"]) == (text or "").encode()
    long = prose(9, 30_000) + " " * 300_000 + "x" * 120_000 + "\n\n  end"
    assert tokens.text_ids(own, long).tolist() == own.encode_ordinary(long)
    endless = " " * 2_000_000 + "x"  # more than the library's own splitting can take
    assert own.decode(tokens.text_ids(own, endless).tolist()) == endless
    assert tokens.encode_texts(no_docs, path).count() == 0


def test_one_id_on_different_texts(spark):
    rows = [(1, prose(1, 200)), (2, prose(1, 200)), (2, prose(2, 200)), (None, prose(1, 200)), (3, prose(3, 200)), (3, prose(3, 200))]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = [tuple(r) for r in near_duplicates.one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted((r for k, r in enumerate(rows) if k != 1), key=str)
    # The second text of document 2 repeats nothing; its first one repeats document 1 and is cut whole.
    cut = repeated_sentences.without_repeats(docs).collect()
    assert sorted((r["doc_id"], len(r["text"])) for r in cut if r["doc_id"]) == sorted([(1, len(rows[0][1])), (2, 0), (2, len(rows[2][1])), *[(3, len(rows[4][1]))] * 2])


def test_repeated_bytes_of_rows_without_their_own_id(spark):
    rows = [(None, "a" + "xyz" * 100), (None, "b" + "xyz" * 100), (4, prose(4, 100)), (4, prose(5, 100)), (5, prose(4, 100)), (6, None)]
    got = repeated_bytes.without_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    left = sorted(((r["doc_id"], bytes(r["kept"]).decode()) for r in got), key=str)
    assert left == sorted([(None, "a"), (None, "b"), (4, ""), (4, rows[3][1]), (5, ""), (6, "")], key=str)


def test_personal_data_in_very_long_numbers_and_lists():
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"{zeros}1.2.3.255") == [("ip", 0, 5009)]
    taken = [("card", 10, 20), ("ip", 12, 15), ("phone", 30, 40)]
    spans = [("email", a, b) for a in range(45) for b in range(a + 1, 46)]
    assert personal_data.clear_of(spans, taken) == [s for s in spans if all(s[2] <= t[1] or t[2] <= s[1] for t in taken)]
    assert personal_data.clear_of(spans, []) == spans


def test_url_trees_learn_from_rare_labels_and_tell_urls_apart(spark):
    rules = {"good.net/": "allow", "bad.net/": "block"}
    plain = [f"http://good.net/a/{i}" for i in range(2000)]
    queries = [f"http://bad.net/x/y/z/{i * 7919}?a={i}&b={i}&c={i}" for i in range(400)]
    unruled = [f"http://one.net/a/{i}" for i in range(20)] + [f"http://two.net/x/y/z/{i * 104729}?a=1&b={i}&c=2" for i in range(20)]

    def verdicts(urls):
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        return {urls[r["page_id"]]: r["verdict"] for r in url_filters.judged_urls(pages, rules, training_rows=200).collect()}

    got = verdicts(plain + queries + unruled)
    assert [got[u] for u in unruled] == ["allow"] * 20 + ["block"] * 20
    rare = verdicts(plain + queries[:1] + unruled)
    assert [rare[u] for u in unruled[:20]] == ["allow"] * 20


def test_words_encode_as_whole_texts_do(tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = packing.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    random = np.random.default_rng(1)
    letters = list("aAbZéÉ.,!?;:'sΣσİ1٣²½_-≠\u0301 \n\t\xa0ßⅣ한글…क\u093c\u0958")
    for n in random.integers(0, 14, 5000):
        text = "".join(random.choice(letters, n))
        assert encoder.texts([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids
