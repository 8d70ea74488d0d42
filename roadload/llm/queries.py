"""The operators applied to the ``documents`` table of a folder, each as a function of (spark, tables_dir).

``TOKENIZER_DIR`` names the folder of tokenizer files, unless a function is given another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadload.llm import (
    bpe_codec,
    edit_fingerprints,
    grammar_files,
    language,
    lattice,
    lexical_search,
    manifest,
    packing,
    passage_quality,
    personal_data,
    piece_codec,
    quality_rules,
    simhash,
)
from roadload.llm.text import crc32_mod, shared_folder

#: Kinds of personal data with an exact public definition; the digest of these spans can be compared between programs.
DEFINED_KINDS = ("email", "ip", "card", "phone")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label) from the table of labels."""
    return table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the documents; ``held_out`` marks the others."""
    docs, fold = table(spark, tables_dir, "documents"), crc32_mod(F.col("doc_id"), 3)
    network = language.train_network(docs.filter(fold != 1))
    found = docs.select("doc_id", (fold == 1).alias("held_out"), language.language(network, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learnt from four fifths of the labels; ``held_out`` marks the others."""
    docs = table(spark, tables_dir, "documents")
    labels = quality_labels(spark, tables_dir).filter(crc32_mod(F.col("doc_id"), 5) != 0)
    model = passage_quality.train_attention(docs, labels)
    held_out = (crc32_mod(F.col("doc_id"), 5) == 0).alias("held_out")
    scored = docs.select("doc_id", held_out, passage_quality.quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability, learnt from six sevenths of the documents; ``held_out`` marks the others."""
    docs = table(spark, tables_dir, "documents").withColumn("learn", crc32_mod(F.col("doc_id"), 7) != 2)
    scored = lattice.score_texts(docs, "learn", tokenizer_file("piece_bpe_32k.model"))
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (crc32_mod(F.col("doc_id"), 7) == 2).alias("held_out"), *names)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal digits, and its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), width=3, most_bits=3)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counted properties, and whether the rules keep it."""
    docs = table(spark, tables_dir, "documents")
    model = quality_rules.train_ngrams(docs, quality_labels(spark, tables_dir))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"]
    return quality_rules.apply_rules(docs.select("doc_id", "text"), model).select("doc_id", *names)


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's edit fingerprint beside that of a heavily edited copy, and how alike they and the next one are."""
    found = edit_fingerprints.with_edited(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        edit_fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        edit_fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token files in the shared folder, and list what is read back."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    grammar_files.write_corpus(table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return grammar_files.read_corpus(spark, path, with_ids=False)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's spans of personal data, counted by kind, with a digest of the kinds that are exactly defined."""
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    defined = F.filter("found", lambda s: s["kind"].isin(*DEFINED_KINDS))
    return found.select(
        "doc_id",
        *[count(k) for k in DEFINED_KINDS],
        F.sha2(joined(defined).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def round_trip_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded and decoded again, with digests of its ids and of the decoded text."""
    path, docs = tokenizer_file("byte_bpe_50k.json"), table(spark, tables_dir, "documents")
    found = docs.select("doc_id", bpe_codec.encoded(F.col("text"), path).alias("ids"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        bpe_codec.ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(bpe_codec.decoded(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"),
    )


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by shared terms: where to look for leaked test questions."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), most=10)


def round_trip_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded with a SentencePiece model and decoded again, with digests of its ids and of the decoded text."""
    path, docs = tokenizer_file("piece_bpe_32k.model"), table(spark, tables_dir, "documents")
    found = docs.select("doc_id", piece_codec.encoded(F.col("text"), path).alias("ids"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(piece_codec.decoded(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"),
    )


def verify_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, and what its proofs say when a seventh of the documents is tampered with.

    Tampering adds one to ``n_chars``, where it is known, of each document whose crc32 of the doc_id is a multiple of 7.
    """
    docs = table(spark, tables_dir, "documents")
    before, n_chars = [F.col(x) for x in ("doc_id", "source", "lang")], F.col("n_chars")
    leaf = manifest.record_hash(*before, n_chars, F.col("text"))
    tampered = manifest.record_hash(*before, n_chars.cast("decimal(20,0)") + 1, F.col("text"))
    found = F.when((crc32_mod(F.col("doc_id"), 7) == 0) & F.col("doc_id").isNotNull(), tampered)
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), found.alias("tampered"))
    proven = manifest.manifest(leaves, group="lang", key="doc_id", leaf="leaf")
    folded = manifest.folded(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root")
    proof = F.sha2(manifest.siblings(F.col("path")).cast("binary"), 256).alias("proof_sha256")
    checked = proven.select("doc_id", "leaf", "subroot", "root", proof, folded)
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
