"""Corpus jobs against brute-force versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from labelcraft.llm import benchmark_overlap, license_notices, line_duplicates, near_duplicates, packing, quality, repeated_passages, surrogates, toxicity, url_rules
from labelcraft.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, row struct<a:int>, id string, digest int"


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Random words with copies, near copies, shared lines, and odd rows."""
    random = np.random.default_rng(7)
    vocabulary = [f"w{k}" for k in range(400)] + ["É", "ß,", "Mixed", "naïve"]
    line = lambda n: " ".join(random.choice(vocabulary, n))
    shared = [line(14), line(30)]
    texts = ["\n".join(line(random.integers(5, 40)) for _ in range(random.integers(1, 6))) for _ in range(40)]
    texts = [t + "\n" + shared[k % 2] if k % 3 else t for k, t in enumerate(texts)]
    texts += [texts[1], texts[1], texts[2] + " end", texts[5].replace(" ", "  ", 1), texts[6][:-20]]
    return texts + [None, "", " \n\t", "one", "one two", "one two", shared[0].upper(), "long " * 3000]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, f"host{k % 2}" if k % 5 else None, (k,), "x", k) for k, t in enumerate(texts)]
    # Two equal rows, and one without an id.
    return spark.createDataFrame([*rows, rows[3], (None, texts[3], None, None, None, None)], SCHEMA)


def by_id(result, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in result.collect() if r["doc_id"] is not None}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 20)] + [(50, k) for k in range(51, 70)] + [(5, 5), (None, 3)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 21)}, **{k: 50 for k in range(50, 70)}}


def test_near_duplicates_equal_all_pairs(documents, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = list(map(shingles, texts))
    home = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((home[a], home[b]))
                home = [low if h == high else h for h in home]
    result = near_duplicates.near_duplicate_components(documents, percent=85)
    assert result.count() == documents.count()
    assert by_id(result, "n_shingles", "component_id", "kept") == {k: (len(s), home[k], home[k] == k) for k, s in enumerate(sets)}
    assert result.where("doc_id is null and kept and component_id is null").count() == 1


def test_large_buckets_lose_no_link(spark):
    """Many variants of one text, of which some are alike only with each other."""
    random = np.random.default_rng(3)
    base = [f"b{k}" for k in range(120)]
    rows = []
    for k in range(150):
        words = list(base)
        for at in random.choice(120, random.integers(0, 5), replace=False):
            words[at] = f"x{k}_{at}"
        rows.append((k, " ".join(words)))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for _, t in rows]
    home = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((home[a], home[b]))
                home = [low if h == high else h for h in home]
    result = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    assert by_id(result, "component_id") == {k: (h,) for k, h in enumerate(home)}


def test_similar_sets_share_a_rarest_shingle():
    random = np.random.default_rng(5)
    counts = random.integers(0, 5, near_duplicates.COUNTED_PLACES)
    for size in (1, 2, 7, 20, 99, 400):
        for _ in range(50):
            own = np.unique(random.integers(0, 2**63, size, dtype=np.uint64))
            changed = int(random.integers(0, size // 10 + 1))
            other = np.unique(np.append(random.permutation(own)[changed:], random.integers(0, 2**63, changed // 2, dtype=np.uint64)))
            if near_duplicates._alike(own, other, 85):
                assert np.isin(near_duplicates.rarest(own, counts, 85), near_duplicates.rarest(other, counts, 85)).any()


def test_pages_of_one_template_are_not_compared(spark):
    """Pages that share most words, but too few to be near duplicates."""
    shared = " ".join(f"t{k}" for k in range(100))
    sets = [(k, k, near_duplicates.shingle_set(shared + "".join(f" p{k}_{n}" for n in range(30))).tobytes()) for k in range(300)]
    sets.append((300, 300, sets[7][2]))
    rows = spark.createDataFrame(sets, "id long, component long, shingles binary")
    found = near_duplicates._with_rare_partner(rows.select("id", "component"), rows.select("id", "shingles"), 85)
    assert {r["id"] for r in found.collect()} == {7, 300}


def test_quality_measures(documents, texts):
    def expected(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)

    assert by_id(quality.rated_documents(documents), *quality.MEASURES) == {k: expected(t) for k, t in enumerate(texts)}


def test_documents_of_boilerplate_are_rejected(spark):
    common = [" ".join(f"menu{line}x{k}" for k in range(30)) for line in range(4)]
    rows = [(k, f"own{k} " * 3 + "\n" + "\n".join(common[j] for j in range(4) if (j + k) % 4 or k % 2) + f"\nitem {chr(97 + k % 26)}{k}", "h") for k in range(60)]
    own = [(100 + k, "\n".join(" ".join(f"d{k}l{j}w{n}" for n in range(20)) for j in range(5)), "h") for k in range(5)]
    rated = by_id(quality.rated_documents(spark.createDataFrame(rows + own + own[:1] * 40, "doc_id long, text string, source string")), "base_failed", "kept")
    assert all(rated[100 + k] == (False, True) for k in range(5))
    assert sum(not kept for failed, kept in rated.values() if not failed) > 30


def test_pages_of_one_template_are_rejected(spark):
    template = "\n".join(" ".join(f"menu{line}{chr(97 + k)}" for k in range(10)) for line in "abcdefghijklmno")
    pages = [(k, f"{template}\nown{chr(97 + k // 26)}{chr(97 + k % 26)} text", "h") for k in range(100)]
    few = [(200 + k, f"{template}\nown{chr(97 + k)} text", "other") for k in range(20)]
    rated = by_id(quality.rated_documents(spark.createDataFrame(pages + few + few[:1] * 40, "doc_id long, text string, source string")), "base_failed", "kept")
    assert {rated[k] for k in range(100)} == {(False, False)}
    assert {rated[200 + k] for k in range(20)} == {(False, True)}


def test_surrogates_keep_kind_format_and_identity(spark):
    # All persons, numbers and the token are made up.
    rows = [
        (1, "Mr. John Smith met Mrs. Anna SMITH; +1 (930) 555-2361 or 930-555-2361, Ab.c@x.org", "a"),
        (2, "card 4111 1111 1111 1111 or 4111111111111111 at 10.1.2.3 token 9233a8ecf7c5b09fe5949719b6b82bc439e9329b", "b"),
        (None, None, "c"), (3, "", "d"), (4, "Frau Иванова, nothing else 12 345", "e"), (4, "Frau Иванова, nothing else 12 345", "e"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, new string")
    result = surrogates.replaced_entities(documents, "key")
    assert result.columns == ["doc_id", "text", "new", "n_entities"] and result.count() == len(rows)
    first, second = by_id(result.where("doc_id < 3"), "text", "n_entities").values()
    names = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs\. (\w+) (\w+); \+1 \((\d{3})\) (\d{3})-(\d{4}) or (\d{3})-(\d{3})-(\d{4}), \S+@\S+", first[0])
    assert names and names[2].upper() == names[4] and names[2] != "Smith" and names[1] != "John"
    assert names.groups()[4:7] == names.groups()[7:10] != ("930", "555", "2361")
    cards = re.search(r"card ([\d ]{19}) or (\d{16}) at ([\d.]+) token ([0-9a-f]{40})$", second[0])
    assert cards and cards[1].replace(" ", "") == cards[2] != "4111111111111111" and (first[1], second[1]) == (5, 4)
    again = surrogates.replaced_entities(documents, "other key")
    assert by_id(again.where("doc_id = 1"), "text")[1] != (first[0],)


def test_surrogates_of_foreign_numbers_and_untitled_names(spark):
    # All persons and numbers are made up.
    numbers = ["+44 20 7946 0958", "+49 30 12345678", "+33 1 23 45 67 89", "+34 912 345 678", "+34912345678", "9305552361"]
    rows = [(k, f"call {n}, now") for k, n in enumerate(numbers)]
    rows += [(10, "Smith? Mr. John Smith came. Then Smith's dog, SMITH and John; a smith, Smithers."), (11, "Smith alone")]
    found = by_id(surrogates.replaced_entities(spark.createDataFrame(rows, "doc_id long, text string"), "key"), "text")
    for k, number in enumerate(numbers):
        new = found[k][0][5:-5]
        assert new != number and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number) and new[:3] == number[:3] * (k < 5) + new[:3] * (k == 5)
    assert found[3][0].replace(" ", "") == found[4][0].replace(" ", "")
    names = re.fullmatch(r"(\w+)\? Mr\. (\w+) (\w+) came\. Then (\w+)'s dog, (\w+) and (\w+); a smith, Smithers\.", found[10][0])
    assert names and names[1] == names[3] == names[4] == names[5].capitalize() != "Smith" and names[2] == names[6] != "John"
    assert found[11][0] == "Smith alone"


def test_surrogates_are_distinct(spark):
    identities = spark.range(2000).select(F.lit("social").alias("kind"), F.lpad((F.col("id") % 1000).cast("string"), 4, "0").alias("identity")).distinct()
    found = surrogates.distinct_surrogates(identities, "k").collect()
    assert len(found) == 1000 == len({r["surrogate"] for r in found})
    assert not {r["surrogate"] for r in found} & {r["identity"] for r in found}


def test_toxicity_of_held_out_texts(spark):
    random = np.random.default_rng(5)
    rows = []
    for k in range(600):
        words = list(random.choice([f"{a}{b}" for a in ("ther", "on", "ing", "est", "and") for b in ("a", "or", "en", "is")], 60))
        toxic = int(k % 4 == 0)
        if toxic:
            words[10], words[40] = random.choice(["grobnix", "sludgehead", "wortlump"], 2)  # made-up insults
        rows.append((k, " ".join(words), toxic))
    data = spark.createDataFrame([*rows, (None, None, None), (900, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data, data.where("doc_id < 400").select("doc_id", "toxic"))
    scores = by_id(toxicity.scored_toxicity(data, model), "score")
    assert np.mean([(scores[k][0] >= 0.7) == toxic for k, _, toxic in rows[400:]]) > 0.97
    assert 0 <= scores[900][0] < 0.5
    assert toxicity.fit_toxicity(data, data.where("toxic = 0").select("doc_id", "toxic")) is None
    assert {r["score"] for r in toxicity.scored_toxicity(data, None).collect()} == {0.0}


def test_toxic_words_of_a_less_frequent_language(spark):
    random = np.random.default_rng(6)
    plain = [f"{a}{b}" for a in ("ther", "on", "ing", "est", "and") for b in ("a", "or", "en", "is")]
    insults = ["grobnix", "sludgehead", "wortlump"]  # made-up, like the rarer ones
    rare = [f"{a}{b}" for a in ("vlurk", "zöpfig", "mäkrul", "qwubbel") for b in ("ost", "ard", "inx", "ump", "eks", "ulf")]
    rows = []
    for k in range(1200):
        words = list(random.choice(plain, 60))
        if k % 3 == 0:
            words[10:50:10] = random.choice(rare, 4, replace=False) if k % 5 == 0 else random.choice(insults, 4)
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data, data.where("doc_id < 800").select("doc_id", "toxic"))
    scores = by_id(toxicity.scored_toxicity(data, model), "score")
    assert np.mean([scores[k][0] >= 0.7 for k in range(810, 1200, 15)]) > 0.8
    assert np.mean([scores[k][0] >= 0.7 for k, _, toxic in rows[800:] if not toxic]) < 0.02


def test_benchmark_words_equal_a_direct_search(spark, documents, texts):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t))
    items = [(1, " ".join(texts[4].split()[3:17])), (2, "one, TWO"), (30, " ".join(texts[4].split()[3:17])), (4, None), (5, "?!"), (6, texts[9]), (7, "absent words only here")]
    windows = defaultdict(set)
    for item, text in items:
        words = cut(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(item)

    def expected(text):
        words, hit, found = cut(text), set(), set()
        for window, of in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= of
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        return len(words), len(hit), len(found), digest, bool(hit)

    columns = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = benchmark_overlap.benchmark_words(documents, benchmark)
    assert result.count() == documents.count()
    assert by_id(result, *columns) == {k: expected(t) for k, t in enumerate(texts)}
    assert not benchmark_overlap.benchmark_words(documents, benchmark.limit(0)).where("contaminated").count()


def test_url_rules(spark):
    urls = [
        "https://a.b.example.net/en/1?x", "http://EXAMPLE.NET/fr/", "http://x.net", "http://notexample.com/de/1", "http://example.com/de/1#a",
        "ftp://q.org/fr/", "http://q.org/french", None, "", "no address", "http://u?a://b/c", "//x.net/", "http://" + "a." * 3000 + "net/" + "b/" * 3000,
    ]
    rules = spark.createDataFrame([*url_rules.RULES, ("block", None, "/")], "verdict string, host string, path string")
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate([*urls, urls[0]])], "page_id long, url string, host string")
    for row in url_rules.matched_rules(pages, rules).collect():
        host = path = ""
        if row["url"] and "://" in row["url"]:
            host, path = re.match(r"([^/?#]*)([^?#]*)", row["url"].split("://", 1)[1]).groups()
        fits = [(len(h + p), h + p, v) for v, h, p in url_rules.RULES if f".{host.lower()}".endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host.lower(), path, rule, verdict)


def test_license_notices_with_errors(spark):
    rows = [
        (1, "Released under the MIT License. under the mit license"), (2, "x Licensed undr the Apache Licence, Version 2.0!"), (3, None), (4, ""),
        (5, "Licensed under CC BY-NC 4.0."), (6, "underthe mit license"), (7, "an apache in the village"),
    ]
    found = by_id(license_notices.license_places(spark.createDataFrame(rows, "doc_id long, text string")), "n_words", "notices")
    assert [(n["first_word"], n["end_word"], n["label"]) for n in found[1][1] if n["exact_phrase"]] == [(1, 5, "mit"), (5, 9, "mit")]
    assert [(n["first_word"], n["end_word"], n["label"]) for n in found[2][1]] == [(1, 8 + 1, "apache-2")] and found[2][1][0]["similarity"] < 1
    assert found[3] == found[4] == (0, []) and found[7][1] == []
    assert {n["label"] for n in found[5][1]} == {"cc-by-nc"}


def test_license_phrases_equal_a_direct_search(spark, texts):
    # A made-up page that repeats its notices very often.
    rows = [(-1, "Under the MIT-license; cc by nc by nc. " * 3000), *enumerate(texts)]
    found = by_id(license_notices.license_places(spark.createDataFrame(rows, "doc_id long, text string")), "n_words", "notices")
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {
            (k, label) for phrase, label in license_notices.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
        }
        n_words, notices = found[doc_id]
        assert n_words == len(words) and {(n["first_word"], n["label"]) for n in notices if n["exact_phrase"]} == places


@pytest.mark.parametrize("bits", [line_duplicates.SEGMENT_BITS, line_duplicates.FILTER_BITS])
def test_repeated_lines_stay_in_the_last_document(documents, texts, bits):
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)

    def expected(k, text):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or k == max(holders[key(x)])]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    result = line_duplicates.without_repeated_lines(documents, filter_bits=bits)
    assert result.columns == [*documents.columns, "n_lines", "n_dropped"] and result.count() == documents.count()
    assert by_id(result, "text", "n_lines", "n_dropped") == {k: expected(k, t) for k, t in enumerate(texts)}


def test_repeated_passages_equal_a_direct_search(documents, texts):
    first, expected = {}, {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], k) < k:
                gone[at : at + 50] = True
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        expected[k] = (bytearray(np.frombuffer(data, np.uint8)[~gone].tobytes()), len(data), int(gone.sum()), runs)
    result = repeated_passages.without_repeated_passages(documents)
    assert result.count() == documents.count()
    assert by_id(result, "kept", "n_bytes", "n_removed", "n_spans") == expected


def test_few_rows_carry_repeated_passages():
    """Rows between tasks follow the repeated stretches, not documents times partitions."""
    random = np.random.default_rng(3)
    shared = "".join(random.choice(list("abcdefgh "), 4000))
    # Made-up texts: one long stretch that all share, between words of their own.
    batch = pd.DataFrame({"id": range(20), "digest": range(20), "text": [f"{k} start {shared} end {k}" for k in range(20)]})
    known = SimpleNamespace(value=(np.full(repeated_passages.MAP_BITS // 8, 255, np.uint8), np.zeros(0, np.int64)))
    sent = pd.concat(repeated_passages._suspects(known, 50)([batch]))
    assert len(sent) <= 51
    found = pd.concat([repeated_passages._sorted_part(rows) for _, rows in sent.groupby("part")])
    assert set(found["id"]) == set(range(1, 20)) and len(found) < 19 * 10


def test_passages_of_very_common_anchors(documents, monkeypatch):
    usual = {r["doc_id"]: r for r in repeated_passages.without_repeated_passages(documents).collect()}
    places = np.arange(0, repeated_passages.MAP_BITS, 2)
    found = repeated_passages.repeated_anchor_map
    monkeypatch.setattr(repeated_passages, "repeated_anchor_map", lambda texts: (found(texts)[0], places[: 1 << 20]))
    assert {r["doc_id"]: r for r in repeated_passages.without_repeated_passages(documents).collect()} == usual


def test_packing_round_trip(documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path, capacity=512, keep_ids=True).toPandas()
    for doc_id, pieces in rows[rows["doc_id"].notna() & (rows["doc_id"] != 3)].groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        ids = np.frombuffer(b"".join(pieces["ids"]), dtype="<u4").tolist()
        assert ids == tokenizer.encode(texts[int(doc_id)] or "", add_special_tokens=False).ids + [1]
        assert (pieces["length"].iloc[:-1] == 512).all() and pieces["start"].tolist() == [512 * k for k in range(len(pieces))]
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows.itertuples())
    rows = rows.sort_values(["sequence_id", "offset"])
    grouped = rows.groupby("sequence_id")["length"]
    assert ((grouped.cumsum() - rows["length"]) == rows["offset"]).all() and grouped.sum().max() <= 512
    in_order = [0]
    for length in rows.sort_values(["doc_id", "piece"])["length"]:
        in_order = [*in_order[:-1], in_order[-1] + length] if in_order[-1] + length <= 512 else [*in_order, length]
    assert rows["sequence_id"].nunique() < len(in_order)


def test_local_search_empties_a_bin():
    lengths = np.array([6, 3, 5, 3, 4, 4, 3, 2])
    bins = packing.local_search(lengths, np.array([0, 0, 1, 1, 2, 2, 3, 3]), 10)
    assert len(set(bins)) == 3 and np.bincount(bins, lengths).max() <= 10


def test_empty_tables(documents):
    none = documents.limit(0)
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert quality.rated_documents(none).count() == 0
    assert line_duplicates.without_repeated_lines(none).count() == 0
    assert repeated_passages.without_repeated_passages(none).count() == 0
    assert surrogates.replaced_entities(none, "k").count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert license_notices.license_places(none).count() == 0
