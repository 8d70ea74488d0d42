"""Each operator against a brute-force version, a round trip or held-out accuracy, over small tables built here."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadload.llm import (
    bpe_codec,
    edit_fingerprints,
    grammar_files,
    language,
    lattice,
    packing,
    passage_quality,
    personal_data,
    quality_rules,
    simhash,
    training,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOWELS = {"aa": "aeiou", "bb": "äöüyj"}


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(draw, lang, n):
    """Made-up words whose vowels depend on the language."""
    words = ["".join(draw.choice("bdklmnrst") + draw.choice(VOWELS[lang]) for _ in range(draw.randint(1, 4))) for _ in range(n)]
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Two invented languages with copies, repeated rows, a very long text, empty texts and nulls in every column."""
    draw = random.Random(4)
    rows = [(i, prose(draw, "aa" if i % 2 else "bb", draw.randint(3, 120)), "aa" if i % 2 else "bb", f"s{i % 3}", 1) for i in range(300)]
    copied = rows[7][1]
    rows += [(300 + i, copied, "aa", "s0", 1) for i in range(40)]
    rows += [(340, "  " + copied.upper() + "\n", "aa", None, None), (341, prose(draw, "aa", 30_000), "aa", "s1", 1)]
    rows += [(342, "", "aa", "s", 0), (343, None, "bb", None, None), (344, " \n\t ", None, "s", 4), (345, "12 34 -- !", None, "s", 9)]
    rows += [(346, "it's 日本語 <|endoftext|> we'll  \n\n 'start x² ½ İ", None, "s", 9), (346, "it's", None, "s", 9)]
    rows += [(None, "no id here at all", None, None, None), (11, rows[11][1], "aa", "s2", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def collected(df):
    return [x.asDict() for x in df.collect()]


def test_language_is_recognised_in_texts_not_learnt_from(docs):
    network = language.train_network(docs.filter("doc_id % 3 != 1"))
    found = collected(docs.select("doc_id", "text", "lang", language.language(network, F.col("text")).alias("found")))
    assert len(found) == docs.count()
    assert {x["found"]["lang_pred"] for x in found} == {"aa", "bb", "und"}
    for x in found:
        has_letter = any(c.isalpha() for c in x["text"] or "")
        assert (x["found"]["lang_pred"] == "und") == (not has_letter)
        assert 0 <= x["found"]["score"] <= 1
    held = [x for x in found if x["doc_id"] is not None and x["doc_id"] < 300 and x["doc_id"] % 3 == 1]
    assert sum(x["found"]["lang_pred"] == x["lang"] for x in held) >= 0.97 * len(held)


def test_rows_with_one_id_teach_their_own_language(spark):
    rows = [(i // 2, f"text {i}", f"l{i % 2}", None, None) for i in range(60)] + [(9, "no label", None, None, None), (9, None, "l1", None, None)]
    sample = training.self_labelled_texts(spark.createDataFrame(rows, SCHEMA), "lang", 1000, 100)
    assert sorted(zip(sample["text"], sample["label"], strict=True)) == sorted((x[1], x[2]) for x in rows[:60])
    few = training.self_labelled_texts(spark.createDataFrame(rows, SCHEMA), "lang", 10, 3)
    assert len(few) == 10 and set(few["text"].str.len()) == {3}


def test_without_labels_there_is_no_language(docs):
    network = language.train_network(docs.filter("lang is null"))
    assert network is None
    assert docs.select(language.language(network, F.col("text"))["lang_pred"]).distinct().collect() == [("und",)]


def test_packing_is_gapless_whole_and_near_the_bound(docs):
    tokenizer = Tokenizer.from_file(file("word_bpe_49k.json"))
    texts = defaultdict(list)
    for x in docs.collect():
        texts[x["doc_id"]].append([*tokenizer.encode(x["text"] or "", add_special_tokens=False).ids, 0])
    found = collected(packing.pack_documents(docs, file("word_bpe_49k.json"), 256, with_ids=True))
    rebuilt, places = defaultdict(list), defaultdict(list)
    for x in sorted(found, key=lambda x: (x["doc_id"] is None, x["doc_id"], x["piece"])):
        assert x["length"] == len(x["ids"]) <= 256 and x["start"] == 256 * x["piece"]
        assert x["ids_crc32"] == zlib.crc32(np.array(x["ids"], "<u4"))
        places[x["sequence_id"]].append((x["offset"], x["length"]))
        rebuilt[x["doc_id"]] += x["ids"]
    assert {k: Counter(v) for k, v in rebuilt.items()} == {k: Counter(itertools.chain(*v)) for k, v in texts.items()}
    assert all(rebuilt[k] == v[0] for k, v in texts.items() if len(v) == 1)
    for spans in places.values():
        ends = 0
        for start, length in sorted(spans):
            assert start == ends
            ends += length
        assert ends <= 256
    assert len(places) <= 1.02 * packing.least_bins(np.array([x["length"] for x in found]), 256)


def test_exchange_between_tasks_saves_sequences(spark):
    draw = random.Random(1)
    lengths = [draw.choice([7, 30, 41, 55, 64]) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    found = packing.pack(pieces, 64, per_task=100).agg(F.countDistinct("sequence_id"), F.count("*"), F.sum("length")).first()
    alone = sum(len(packing.best_fit(np.array(lengths[i : i + 100]), 64)[2]) for i in range(0, 3000, 100))
    assert found[1:] == (3000, sum(lengths)) and found[0] < alone


def test_lower_bounds_hold_against_exhaustive_packing():
    draw = random.Random(2)

    def fewest(lengths, bins):
        if not lengths:
            return len(bins)
        options = {b: i for i, b in enumerate(bins) if b >= lengths[0]}
        tries = [fewest(lengths[1:], [*bins[:i], b - lengths[0], *bins[i + 1 :]]) for b, i in options.items()]
        return min([*tries, fewest(lengths[1:], [*bins, 20 - lengths[0]])])

    for _ in range(60):
        lengths = [draw.randint(1, 20) for _ in range(6)]
        assert packing.least_bins(np.array(lengths), 20) <= fewest(lengths, []) <= len(packing.best_fit(np.array(lengths), 20)[2])
    assert packing.least_bins(np.array([11] * 5), 20) == 5


def labelled(docs):
    """Good documents as they are, and every third one spoilt by signs between its words."""
    spoilt = F.regexp_replace("text", " ", " | # ")
    bad = F.col("doc_id") % 3 == 0
    rows = docs.filter("doc_id < 300").withColumn("text", F.when(bad, spoilt).otherwise(F.col("text")))
    labels = rows.select("doc_id", (~bad).cast("int").alias("label")).distinct()
    return rows, labels.union(labels.limit(1).selectExpr("null", "1")).union(labels.limit(1).selectExpr("1", "null"))


def accuracy(rows, score):
    right = (F.col(score) >= 0.3) == (F.col("doc_id") % 3 != 0)
    return rows.filter("doc_id % 5 = 0").agg(F.avg(right.cast("int"))).first()[0]


def test_attention_over_passages_learns_quality(docs):
    rows, labels = labelled(docs)
    model = passage_quality.train_attention(rows, labels.filter("doc_id is null or doc_id % 5 != 0"))
    assert accuracy(rows.withColumn("score", passage_quality.quality(model, F.col("text"))), "score") > 0.95
    scores = docs.select(passage_quality.quality(model, F.col("text"))).collect()
    assert len(scores) == docs.count() and all(0 <= x[0] <= 1 for x in scores)
    assert passage_quality.train_attention(rows, labels.filter("false")) is None




def counted(text):
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_a_plain_reading(spark, docs):
    draw = random.Random(3)
    texts = ["".join(draw.choices(["a", "é ", "b ", "\n", "|", "a b c d e f g h ", " "], k=draw.randint(0, 60))) for _ in range(500)]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 1000)), "doc_id long, text string"))
    rows, labels = labelled(docs)
    model = quality_rules.train_ngrams(rows, labels)
    for x in collected(quality_rules.apply_rules(more, model)):
        found = tuple(x[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == counted(x["text"] or "")
        assert x["base_failed"] == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert x["kept"] == (not x["base_failed"] and x["probability"] >= 0.3)


def test_ngram_probabilities_are_calibrated(docs):
    rows, labels = labelled(docs)
    model = quality_rules.train_ngrams(rows, labels.filter("doc_id % 5 != 0"), epochs=20)
    scored = rows.withColumn("score", quality_rules.measured(model, F.col("text"))["probability"])
    assert accuracy(scored, "score") > 0.95
    assert abs(scored.agg(F.avg("score")).first()[0] - 2 / 3) < 0.1


def test_lattice_sums_all_segmentations():
    path = file("piece_bpe_32k.model")
    share = lattice.prior(path)
    assert share.sum() == pytest.approx(1)
    pieces, scorer = lattice.vocabulary(path), lattice.Lattice(path, share)
    weight = {pieces.id_to_piece(i): share[i] for i in range(pieces.get_piece_size()) if not pieces.is_control(i)}

    def total(text):
        if not text:
            return 1.0
        found = sum(weight[text[:i]] * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in weight)
        if text[0] not in weight:
            found += math.prod(weight[f"<0x{b:02X}>"] for b in text[0].encode()) * total(text[1:])
        return found

    for word in ("the", "x", "été", "aaaaaaaaa", "a\U0001d4b3b", "\U0001d4b3\U0001d4b3", "###"):
        assert scorer.word(word) == pytest.approx(math.log(total("▁" + word)))


@pytest.mark.parametrize("common", [0, 5, 200_000])
def test_language_model_scores(docs, common):
    path = file("piece_bpe_32k.model")
    rows = docs.withColumn("learn", F.col("doc_id") % 7 != 2)
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    all_rows = rows.collect()
    learnt = Counter(w for x in all_rows if x["learn"] for w in [*WORD.findall(lower(x["text"])), "\n"])
    n, floor = sum(learnt.values()), sum(learnt.values()) + len(learnt) + 1
    expected = Counter()
    for x in all_rows:
        tokens = [*WORD.findall(lower(x["text"])), "\n"]
        base = sum(math.log10((learnt[w] + 1) / floor) for w in tokens)
        expected[x["doc_id"], len(tokens), sum(learnt[w] > 0 for w in tokens), n, round(base, 5)] += 1
    found = collected(lattice.score_texts(rows, "learn", path, common))
    assert Counter((x["doc_id"], x["n_tokens"], x["n_known"], x["train_tokens"], round(x["base_score"], 5)) for x in found) == expected
    assert all(x["score"] < 0 for x in found)


def test_fingerprints_and_groups_equal_a_plain_reading(docs):
    def printed(text):
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    expected = [(x["doc_id"], printed(x["text"])) for x in docs.collect()]
    found = collected(simhash.near_duplicates(docs))
    assert Counter((x["doc_id"], x["fp"] % 2**64) for x in found) == Counter(expected)
    prints = sorted({p for _, p in expected})
    root = {p: p for p in prints}

    def top(p):
        return p if root[p] == p else top(root[p])

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            root[top(a)] = top(b)
    lowest = {}
    for i, p in expected:
        if i is not None:
            lowest[top(p)] = min(i, lowest.get(top(p), i))
    assert all(x["component_id"] == lowest.get(top(x["fp"] % 2**64)) for x in found)


def test_every_close_pair_is_found_once_and_chains_are_joined(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(150)]
    for v in values[:100]:
        for _ in range(6):  # a chain of steps of up to three bits
            v ^= sum({1 << draw.randrange(64) for _ in range(draw.randint(1, 3))})
            values.append(v)
    values = list({*values, 0, 2**64 - 1})
    prints = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fp long")
    found = [(a % 2**64, b % 2**64) for a, b in simhash.close_pairs(prints).collect()]
    assert len(found) == len(set(found))
    expected = {frozenset(p) for p in itertools.combinations(values, 2) if (p[0] ^ p[1]).bit_count() <= 3}
    assert {frozenset(x) for x in found} == expected
    line = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901)], "a long, b long")
    sizes = simhash.groups(line).groupBy("root").count().collect()
    assert sorted(x["count"] for x in sizes) == [2, 201]
    with pytest.raises(ValueError):
        simhash.close_pairs(prints, 3, 3)


def test_edited_texts_stay_alike(docs):
    rows = sorted((x["doc_id"] is not None, x["doc_id"] or 0, x["text"] or "") for x in docs.collect())
    expected = Counter()
    for x, y in zip(rows, rows[1:] + rows[:1], strict=True):
        moved = len(x[2]) // 4
        expected[x[1] if x[0] else None, len(x[2]), x[2][: len(x[2]) - moved] + y[2][:moved]] += 1
    found = collected(edit_fingerprints.with_edited(docs, per_range=40))
    assert Counter((x["doc_id"], x["n_chars"], x["edited"]) for x in found) == expected
    for x in found:
        assert x["edited_fingerprint"] == edit_fingerprints.fingerprint_of(x["edited"])
        if x["n_chars"] > 200 and x["fingerprint"] != x["next_fingerprint"]:
            near, other = (edit_fingerprints.likeness_of(x["fingerprint"], x[k]) for k in ("edited_fingerprint", "next_fingerprint"))
            assert near > 0.5 > other


def test_near_copies_anywhere_in_the_table_are_found(spark):
    draw = random.Random(12)
    rows, families = [], 120
    for i in range(families):  # four texts each, two of them a few edits apart from the first
        text = prose(draw, "aa", draw.choice([12, 40, 200, 900]))
        rows.append((i, text))
        for n in (1, 2):
            for _ in range(n * max(1, len(text) // 400)):
                at = draw.randrange(len(text))
                text = text[:at] + draw.choice(["", "x", "yz"]) + text[at + draw.randint(0, 1) :]
            rows.append((i + n * families, text))
        rows.append((i + 3 * families, text))
    rows += [(None, rows[0][1]), (5000, None), (5001, "")]
    found = edit_fingerprints.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    component = {x["doc_id"]: x["component_id"] for x in found if x["doc_id"] is not None}
    prints = {i: edit_fingerprints.fingerprint_of(text or "") for i, text in rows if i is not None}
    pairs = [(a, b) for a, b in itertools.combinations(prints, 2) if edit_fingerprints.likeness_of(prints[a], prints[b]) >= 0.8]
    assert len(pairs) > 400 and np.mean([component[a] == component[b] for a, b in pairs]) >= 0.9
    assert component[5001] == 5000 and all(a % families == i % families for i, a in component.items() if i < 5000)


def test_an_insertion_changes_few_samples():
    draw = random.Random(6)
    alike = []
    for _ in range(40):
        text = prose(draw, "aa", 400)
        alike.append(edit_fingerprints.likeness_of(*map(edit_fingerprints.fingerprint_of, (text, text[:900] + "xyz" + text[900:]))))
    assert sorted(alike)[20] > 0.9


def test_short_texts_are_as_alike_as_their_samples():
    draw = random.Random(10)
    for _ in range(300):
        text = "".join(draw.choices("abcdefghijklmnop", k=draw.randint(4, 7)))
        a, b = (edit_fingerprints.fingerprint_of(x) for x in (text, text[:-1] + "z"))
        shown = [(x, y) for x, y in zip(a, b, strict=True) if (x, y) != ("-", "-")]
        assert edit_fingerprints.likeness_of(a, b) == pytest.approx(sum(x == y for x, y in shown) / len(shown))


def test_files_return_every_document(spark, docs, scratch):
    tokenizer = Tokenizer.from_file(file("byte_bpe_50k.json"))
    grammar_files.write_corpus(docs, f"{scratch}/files", file("byte_bpe_50k.json"), per_range=50, block_tokens=2000)
    rows = sorted((x["doc_id"] is not None, x["doc_id"] or 0, x["text"] or "") for x in docs.collect())
    expected, start = [], 0
    for known, doc_id, text in rows:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id if known else None, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids))
        start += len(ids)
    assert sorted(map(tuple, grammar_files.read_corpus(spark, f"{scratch}/files").collect()), key=lambda x: x[1]) == expected
    block = spark.read.parquet(f"{scratch}/files").orderBy(F.desc("n_tokens")).first().asDict()
    place, ids = block["doc_ids"].index(341), next(x[4] for x in expected if x[0] == 341)
    for a, b in ((0, 5), (17, 400), (len(ids) - 3, len(ids)), (9, 9)):
        assert grammar_files.ids_between(block, place, a, b).tolist() == ids[a:b]


def test_grammars_shorten_repetitive_sequences():
    ids = np.tile(np.array([5, 6, 7, 5, 5, 5, 0, 9], np.uint32), 500)
    passage = np.random.default_rng(3).integers(1, 90, 3000).astype(np.uint32)
    copies = np.tile(np.append(passage, 0), 64)  # documents of the same 3,000 ids
    for base in (100, 65_500, 1 << 17):
        for whole, most in ((ids, len(ids) / 2), (copies, 64 * 12)):
            symbols, rules = grammar_files.shorten(whole, base)
            assert len(symbols) < most
            assert grammar_files.expand(symbols, base, rules).tolist() == whole.tolist()
            lengths = grammar_files.expansion_lengths(base, rules)
            assert sum(lengths[symbols[symbols >= base].astype(np.int64) - base]) + (symbols < base).sum() == len(whole)


def test_no_frequent_pair_remains():
    draw = np.random.default_rng(5)
    ids = np.minimum(draw.zipf(1.3, 60_000), 3000).astype(np.uint32)
    symbols, _ = grammar_files.shorten(ids, 3001)
    assert max(Counter(itertools.pairwise(symbols.tolist())).values()) < 16


def defined_spans(text):
    """The exactly defined kinds, by regular expressions over the whole text."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] * all(int(x) < 256 for x in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])[::-1]
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits)) % 10 == 0
        found += [("card", *m.span())] * (12 <= len(digits) <= 19 and luhn)
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] * (9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
    return sorted(found, key=lambda x: (x[1], personal_data.KINDS.index(x[0])))


def test_anchored_spans_equal_regular_expressions():
    draw = random.Random(7)  # all addresses and numbers here are made up for the test
    parts = ["@", "a", "b.c", "-", ".", "+", "1", "22", "256", "4111111111111111", "(0", "1.2.3.4", ") ", " ", "é", "x@y.zz", "+1 (017) 555-7713", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 16)))
        assert [x for x in personal_data.spans_in(text) if x[0] in personal_data.KINDS[:4]] == defined_spans(text), text


def test_added_kinds_and_masking(spark):
    # made-up values for the test
    text = "é token = \"0123456789abcdef0123\" at ftp://me:pw@host.example/x, GB82 WEST 1234 5698 7654 32, write a.b@c.example."
    assert [x[0] for x in personal_data.spans_in(text)] == ["secret", "login", "email", "iban", "email"]
    rows = spark.createDataFrame([(text,), (None,), ("",), ("plain 12",)], "text string").select(personal_data.masked(F.col("text")))
    assert [x[0] for x in rows.collect()] == ['é token = "[secret]" at [login]/x, [iban], write [email].', None, "", "plain 12"]


@pytest.mark.parametrize(
    ("text", "value"),
    [  # all values are made up for the test
        ("API_KEY=abcd1234efgh5678", "abcd1234efgh5678"),
        ("AWS_SECRET_ACCESS_KEY=aB3/aB3+aB3/aB3+aB3", "aB3/aB3+aB3/aB3+aB3"),
        ("secret_key = 'abcd1234efgh5678'", "abcd1234efgh5678"),
        ('{"accessTokenId": "abcd1234.efgh5678.ijkl"}', "abcd1234.efgh5678.ijkl"),
        ("İ X-Api-Key: abcd1234efgh5678.", "abcd1234efgh5678"),
        ("Password: hunter2.", "hunter2"),
        ("password=hunter2", "hunter2"),
        ("?user=me&password=hunter2&page=3", "hunter2"),
        ('DB_PASSWORD = "two words, $igns"', "two words, $igns"),
        ("config['password'] = 'hunter2'", "hunter2"),
        ("token = short", None),
        ("tokenizer = abcd1234efgh5678", None),
        ("Token::abcd1234efgh5678", None),
        ("the password\nis long", None),
    ],
)
def test_secrets_are_found_by_their_names(text, value):
    assert [text[s:e] for kind, s, e in personal_data.spans_in(text) if kind == "secret"] == [value] * (value is not None)


def test_codec_equals_the_tokenizer_and_restores_texts(spark, docs):
    path = file("byte_bpe_50k.json")
    tokenizer, draw = Tokenizer.from_file(path), random.Random(8)
    parts = ["a", "aa", "s", "the", "ing", "'", "'s", "'ll", " ", "\n", "1", "...", "é", "日本", "—", "<|endoftext|>", "e", "r"]
    texts = [("".join(draw.choices(parts, k=draw.randint(0, 30))),) for _ in range(3000)]
    rows = docs.select("text").union(spark.createDataFrame(texts, "text string"))
    rows = rows.withColumn("ids", bpe_codec.encoded(F.col("text"), path))
    rows = rows.withColumns({"back": bpe_codec.decoded(F.col("ids"), path), "digest": bpe_codec.ids_digest(F.col("ids"))})
    for x in rows.collect():
        assert x["ids"] == tokenizer.encode(x["text"] or "", add_special_tokens=False).ids
        assert x["back"] == (x["text"] or "")
        assert x["digest"] == sha256(np.array(x["ids"], "<u4").tobytes()).hexdigest()


def test_operators_take_empty_tables(spark, docs, scratch):
    none = docs.filter("doc_id = -1")
    grammar_files.write_corpus(none, f"{scratch}/none", file("byte_bpe_50k.json"))
    for rows in (
        none.select(language.language(language.train_network(none), F.col("text"))),
        packing.pack_documents(none, file("word_bpe_49k.json")),
        lattice.score_texts(none.withColumn("learn", F.lit(True)), "learn", file("piece_bpe_32k.model")),
        simhash.near_duplicates(none),
        quality_rules.apply_rules(none, None),
        edit_fingerprints.with_edited(none),
        grammar_files.read_corpus(spark, f"{scratch}/none"),
        none.select(personal_data.personal_spans(F.col("text"))),
        none.select(bpe_codec.encoded(F.col("text"), file("byte_bpe_50k.json"))),
    ):
        assert rows.count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, scratch):
    rows, labels = labelled(docs)
    labels.withColumnsRenamed({"label": "quality"}).write.parquet(f"{scratch}/labels.parquet")
    extra = rows.withColumns({"fp": F.lit(1), "row": F.lit(2), "score": F.lit("x"), "component_id": F.lit(None).cast("int")})
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        extra_columns = extra.columns
        extra = stage(spark, extra, scratch).cache()
        kept[name] = extra.select("doc_id").distinct().count()
        if name != "packing":
            assert extra.columns == extra_columns
    good = rows.filter("doc_id % 3 != 0").select("doc_id").distinct().count()
    assert min(kept.values()) >= 0.97 * good and kept["packing"] <= 1.05 * good


def test_stages_keep_the_values_of_columns_with_any_name(spark, docs, scratch):
    names = ["_found", "found", "_row", "row", "doc", "a.b", "component_id"]
    rows = labelled(docs)[0].withColumns({x: F.concat(F.lit(x), "doc_id") for x in names})
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_near_duplicates):
        found = stage(spark, rows, scratch)
        assert found.columns == rows.columns
        kept = found.select("doc_id", *[F.col(f"`{x}`") for x in names]).collect()
        assert kept and all(x[i + 1] == f"{name}{x.doc_id}" for x in kept for i, name in enumerate(names) if x.doc_id is not None)


def test_documents_stay_where_no_language_is_named(spark, scratch):
    rows = spark.createDataFrame([(1, "été", None, "s", 3), (2, "12 --", None, "s", 5), (3, None, None, "s", 0)], SCHEMA)
    assert [x["doc_id"] for x in corpus_pipeline.keep_known_languages(spark, rows, scratch).collect()] == [1]


def test_one_row_of_each_group_of_near_duplicates_stays(spark, scratch):
    draw = random.Random(9)
    a, b, c = (prose(draw, "aa", 60) for _ in range(3))
    texts = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c)]
    rows = spark.createDataFrame([(i, t, "aa", "s", 1) for i, t in texts], SCHEMA)
    found = corpus_pipeline.drop_near_duplicates(spark, rows, scratch)
    assert Counter((x["doc_id"], x["text"]) for x in found.collect()) == Counter([(1, a), (2, b), (None, c)])


def test_packed_sequences_hold_the_tokens_of_masked_texts(spark, scratch):
    texts = {1: "write to a.b@c.example today", 2: "nothing to hide", 3: None}  # made-up address
    rows = spark.createDataFrame([(i, t, "aa", "s", 1) for i, t in texts.items()], SCHEMA)
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.mask_personal_data(spark, rows, scratch), scratch)
    tokenizer = Tokenizer.from_file(file("word_bpe_49k.json"))
    texts[1] = "write to [email] today"
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    assert {x["doc_id"]: x["ids"] for x in packed.collect()} == expected


def test_a_packing_task_has_a_bounded_share(spark):
    pieces = spark.range(4000).selectExpr("id", "50L as length")
    found = packing.pack(pieces, 100, per_task=200).withColumn("share", F.shiftright("sequence_id", 28))
    sizes = [x["count"] for x in found.groupBy("share").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 300
