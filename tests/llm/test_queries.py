"""The operators' results over a whole ``documents`` table, each column against a plain reading of the texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from math import log10

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadload.llm import queries
from tests.llm.test_operators import SCHEMA, WORD, counted, defined_spans, file, prose


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with 150 documents in two invented languages, and (doc_id, text) of each by ascending id."""
    draw, folder = random.Random(21), str(tmp_path_factory.mktemp("tables"))
    texts = [prose(draw, "aa" if i % 2 else "bb", draw.randint(1, 150)) for i in range(140)]
    texts += [None, "", " \n", "12 34", "A a\x00 a", "x", texts[3], texts[3].upper() + "!", "İ日本 <|endoftext|> it's\n\n", prose(draw, "aa", 6000)]
    for i in range(0, 140, 5):  # made-up address, network number, card and phone number
        texts[i] += f" me{i}@home.example 10.0.0.{i}, card 4111 1111 1111 1111, phone +1 (017) 555-77{i:02}"
    rows = [(7 * i + 3, t, None if i > 139 else "aa" if i % 2 else "bb", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], i % 2, 0) for i, r in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r[1] or "" for r in rows}


def by_id(rows):
    found = {x["doc_id"]: x for x in rows.collect()}
    assert len(found) == rows.count()
    return found


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_language_and_quality(spark, tables):
    folder, texts = tables
    found, scored = by_id(queries.predict_language(spark, folder)), by_id(queries.score_quality(spark, folder))
    assert found.keys() == scored.keys() == texts.keys()
    for i, text in texts.items():
        assert found[i].held_out == (fold(i, 3) == 1) and 0 <= found[i].score <= 1
        assert found[i].lang_pred in (("aa", "bb") if any(map(str.isalpha, text)) else ("und",))
        assert scored[i].held_out == (fold(i, 5) == 0) and 0 <= scored[i].score <= 1
        assert scored[i].predicted == (scored[i].score >= 0.3)


def test_language_model_base(spark, tables):
    folder, texts = tables
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for i, t in texts.items()}
    counts = Counter(x for i, t in tokens.items() if fold(i, 7) != 2 for x in t)
    total, kinds = sum(counts.values()), len(counts)
    found = by_id(queries.score_language_model(spark, folder))
    assert found.keys() == texts.keys()
    for i, t in tokens.items():
        base = sum(log10((counts[x] + 1) / (total + kinds + 1)) for x in t)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
        assert found[i][1:5] == (fold(i, 7) == 2, len(t), sum(counts[x] > 0 for x in t), total)


def test_base_of_the_quality_rules(spark, tables):
    folder, texts = tables
    found = by_id(queries.apply_quality_rules(spark, folder))
    assert {i: tuple(x[1:6]) for i, x in found.items()} == {i: counted(t) for i, t in texts.items()}
    assert all(x.base_failed == (x.n_words < 20 or 100 * x.n_repeat_words > 30 * x.n_words) for x in found.values())


def test_edited_texts(spark, tables):
    folder, texts = tables
    found, ids = by_id(queries.fingerprint_edits(spark, folder)), sorted(texts)
    assert found.keys() == texts.keys()
    for i, following in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, moved, x = texts[i], len(texts[i]) // 4, found[i]
        edited = text[: len(text) - moved] + texts[following][:moved]
        assert (x.n_chars, x.edited_sha256) == (len(text), digest(edited))
        assert (x.fingerprint == x.edited_fingerprint) >= (text == edited)
        assert 0 <= x.near_next <= 1 and (len(text) < 200 or x.near_edited > max(0.5, x.near_next))


def test_token_files_and_round_trips(spark, tables):
    folder, texts = tables
    stored, coded = by_id(queries.write_token_files(spark, folder)), by_id(queries.round_trip_tokens(spark, folder))
    tokenizer, start = Tokenizer.from_file(file("byte_bpe_50k.json")), 0
    assert stored.keys() == coded.keys() == texts.keys()
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids
        whole = np.array([*ids, 0], "<u4").tobytes()
        assert tuple(stored[i])[1:4] == (start, len(ids) + 1, zlib.crc32(whole))
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(coded[i])[1:] == (len(ids), digest(whole[:-4]), digest(decoded))
        start += len(ids) + 1


def test_packed_pieces(spark, tables):
    folder, texts = tables
    tokenizer, expected = Tokenizer.from_file(file("word_bpe_49k.json")), {}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for n, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected[i, n] = (start, len(piece), zlib.crc32(piece.tobytes()))
    found = queries.pack_documents(spark, folder).collect()
    assert {(x.doc_id, x.piece): (x.start, x.length, x.ids_crc32) for x in found} == expected and len(found) == len(expected)
    ends = Counter()
    for x in sorted(found, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == ends[x.sequence_id]
        ends[x.sequence_id] += x.length
    assert max(ends.values()) <= 2048


def test_personal_data_columns(spark, tables):
    folder, texts = tables
    found = by_id(queries.find_personal_data(spark, folder))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = defined_spans(text)
        joined, kinds = [f"{k}:{s}:{e}" for k, s, e in spans], Counter(k for k, _, _ in spans)
        assert tuple(found[i])[1:6] == (kinds["email"], kinds["ip"], kinds["card"], kinds["phone"], digest(",".join(joined)))
        assert set(joined) <= set(found[i].spans.split(","))
    assert sum(x.n_card for x in found.values()) >= 28


def test_digits_of_near_duplicates(spark, tables):
    folder, texts = tables
    found = by_id(queries.near_duplicates(spark, folder))
    assert found.keys() == texts.keys() and all(re.fullmatch("[0-9a-f]{16}", x.fingerprint) for x in found.values())
    empty = sorted(i for i, t in texts.items() if not WORD.search(t))
    assert {found[i].fingerprint for i in empty} == {"0" * 16} and {found[i].component_id for i in empty} == {empty[0]}
    copies = sorted(i for i, t in texts.items() if t == texts[24])
    assert len(copies) == 2 and {found[i].component_id for i in copies} == {24}
