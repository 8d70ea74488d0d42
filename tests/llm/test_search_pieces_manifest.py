"""Lexical search, SentencePiece coding and the Merkle manifest against plain readings of what they promise."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadload.llm import lexical_search, manifest, piece_codec, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, path int, hash string"
UPPER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents with copies, repeated ids, nulls, odd characters, a very long text and columns of clashing names."""
    draw = random.Random(5)
    words = ["the", "The", "of", "é", "É", "日本", "x1", "zebra", "quartz", "lamp", "a\0", "b", "▁mark", "it's", *map(str, range(60))]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "  ", ", ", "\n", "-"]) for _ in range(draw.randint(0, 60))) for _ in range(400)]
    texts += [texts[3]] * 50 + ["", None, " ", "▁", "   ", "\t\n", "zebra " * 9, "word " * 40_000]
    langs = ["en", "en", "en", "é", "zz", None]
    rows = [(i, t, draw.choice(langs), draw.choice(["s", None]), draw.choice([7, None]), 1, 2, "h") for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (5, "another text of five", None, None, None, None, None, None), (None, "no id zebra", "solo", "s", 3, 1, 1, "")]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "The zebra, the QUARTZ"), (2, texts[3]), (3, None), (4, ""), (5, "nowhere found"), (6, "é x1 b"), (6, "é x1 b")]
    items += [(7, " ".join(map(str, range(60))) + " lamp of 日本 the b É it s")]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, items


def ranked(rows, items, most):
    """All scores of all documents, by the formula."""
    counts = [(r[0], Counter(x.translate(UPPER) for x in TERM.findall(r[1] or ""))) for r in rows]
    n_docs, all_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in {(i, t) for i, t in items if t}:
        scores = []
        for doc_id, c in counts:
            m, score = 25 + 75 * c.total() * n_docs // all_terms, 0
            for t in TERM.findall(text):
                if tf := c[t.translate(UPPER)]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t.translate(UPPER)] + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 8 * m))
            scores += [(-score, doc_id is not None, doc_id or 0, doc_id)] * (score > 0)
        found += [(item, i, x[3], -x[0]) for i, x in enumerate(sorted(scores)[:most], 1)]
    return sorted(found)


def test_search_returns_the_best_of_all_scores(spark, tables):
    folder, rows, items = tables
    assert sorted(map(tuple, queries.search_benchmark(spark, folder).collect())) == ranked(rows, items, 10)
    docs, texts = (queries.table(spark, folder, x) for x in ("documents", "benchmark"))
    in_blocks = lexical_search.search(docs, texts, most=3, block_bytes=200)
    assert sorted(map(tuple, in_blocks.collect())) == ranked(rows, items, 3)


def test_pieces_equal_the_model_and_restore_texts(spark, tables):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, draw = SentencePieceProcessor(model_file=path), random.Random(6)
    parts = ["a", "the", "ing", " ", "  ", "     ", "\n", "\t", "1", "▁", "é", "日本", "—", "<s>", "<0x41>", "\0", "ſ", "ﬁ", "🙂", "́"]
    texts = [("".join(draw.choices(parts, k=draw.randint(0, 30))),) for _ in range(5000)]
    rows = spark.createDataFrame(texts, "text string").withColumn("ids", piece_codec.encoded(F.col("text"), path))
    for x in rows.withColumn("back", piece_codec.decoded(F.col("ids"), path)).collect():
        assert x["ids"] == model.encode(x["text"]) and x["back"] == model.decode(x["ids"]), repr(x["text"])
    lists = [([draw.choice([0, 1, 2, 259, 28705, *range(300, 330)]) for _ in range(draw.randint(0, 5))],) for _ in range(500)]
    for x in spark.createDataFrame(lists, "ids array<int>").withColumn("back", piece_codec.decoded(F.col("ids"), path)).collect():
        assert x["back"] == model.decode(x["ids"]), x["ids"]
    found = []
    for doc_id, text, *_ in tables[1]:
        ids = model.encode(text or "")
        digests = [sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), model.decode(ids))]
        found.append((doc_id, len(ids), *digests))
    assert Counter(map(tuple, queries.round_trip_pieces(spark, tables[0]).collect())) == Counter(found)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in values])


def climb(nodes, fanout):
    """The root over ``nodes``, and each node's siblings on the left and on the right, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for i, _ in enumerate(nodes):
            first = i - i % fanout
            for leaf in members[i]:
                paths[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
        members = [sum(members[i : i + fanout], []) for i in runs]
        nodes = [digest(*nodes[i : i + fanout]) for i in runs]
    return nodes[0], paths


def manifest_of(rows, fanout):
    """(doc_id, leaf, subroot, root, path, changed leaf) of each row."""
    groups = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        leaf = leaf_of(doc_id, source, lang, n_chars, text)
        changed = doc_id is not None and n_chars is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0
        other = leaf_of(doc_id, source, lang, n_chars + 1, text) if changed else leaf
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf, doc_id, other))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [climb([x[2] for x in sorted(groups[name])], fanout) for name in names]
    root, above = climb([x[0] for x in trees], fanout)
    for name, (subroot, paths), upper in zip(names, trees, above, strict=True):
        for (*_, leaf, doc_id, other), path in zip(sorted(groups[name]), paths, strict=True):
            yield doc_id, leaf, subroot, root, path + upper, other


def test_manifest_equals_a_tree_built_node_by_node(spark, tables):
    expected = []
    for doc_id, leaf, subroot, root, path, node in manifest_of(tables[1], 2):
        for left, right in path:
            node = digest(left, node, right)
        expected.append((doc_id, leaf, subroot, root, digest(*[x for step in path for x in step]), node, node == root))
    found = queries.verify_manifest(spark, tables[0])
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert {x[-1] for x in expected} == {True, False}


@pytest.mark.parametrize(("fanout", "levels"), [(3, 2), (5, 1), (2, 3)])
def test_manifest_takes_any_fanout_and_keeps_columns(spark, tables, fanout, levels):
    docs = queries.table(spark, tables[0], "documents")
    leaf = manifest.record_hash(*[F.col(x) for x in ("doc_id", "source", "lang", "n_chars", "text")])
    found = manifest.manifest(docs.withColumn("leaf", leaf), "lang", "doc_id", "leaf", fanout, levels)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "hash", "leaf", "subroot", "root", "path"]
    expected = [(i, leaf, subroot, root, tuple(path)) for i, leaf, subroot, root, path, _ in manifest_of(tables[1], fanout)]
    shown = [(x.doc_id, x.leaf, x.subroot, x.root, tuple((s.left, s.right) for s in x.path)) for x in found.collect()]
    assert Counter(shown) == Counter(expected)


def test_empty_tables_give_empty_results(spark, tables, scratch):
    for name in ("documents", "benchmark"):
        queries.table(spark, tables[0], name).filter("false").write.parquet(f"{scratch}/{name}.parquet")
    for query in (queries.search_benchmark, queries.round_trip_pieces, queries.verify_manifest):
        assert query(spark, scratch).count() == 0
    queries.table(spark, tables[0], "benchmark").write.parquet(f"{scratch}/again/benchmark.parquet")
    queries.table(spark, tables[0], "documents").filter("false").write.parquet(f"{scratch}/again/documents.parquet")
    assert queries.search_benchmark(spark, f"{scratch}/again").count() == 0


def test_span_hashes_tell_texts_with_nul_apart():
    from roadload.llm.text import span_hashes

    texts = [b"b", b"a\0", b"a", b"a\0\0", b"\0", b"", b"c\0\0\0\0\0\0\0\0", b"c\0\0\0\0\0\0\0"]
    at = np.cumsum([0, *map(len, texts)])
    assert len(set(span_hashes(np.frombuffer(b"".join(texts), np.uint8), at[:-1], at[1:]).tolist())) == len(texts)
