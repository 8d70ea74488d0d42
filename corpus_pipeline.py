"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as Parquet and read again as the next
stage's ``docs``. All but the last return the columns of ``documents``.

The stages lower the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` to 500. Its default of 10,000 suits numbers;
as many whole texts at a time take hundreds of megabytes of each executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadload.llm import language, packing, passage_quality, personal_data, queries, simhash
from roadload.llm.text import shared_folder, stored


def use_small_batches(spark: SparkSession, most_rows: int = 500) -> None:
    """From now on, Python workers of this session get at most so many rows at a time. A lower setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= most_rows:
        spark.conf.set(name, str(most_rows))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labels, scores 0.3 or more."""
    use_small_batches(spark)
    model = passage_quality.train_attention(docs, queries.quality_labels(spark, tables_dir))
    return docs.filter(passage_quality.quality(model, F.col("text")) >= 0.3)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised with a probability of at least 0.3; a null ``lang`` becomes that language.

    Where no document names its language, none can be learnt: every document with a letter stays, its ``lang`` null.
    """
    use_small_batches(spark)
    network = language.train_network(docs)
    if network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # The document is one column meanwhile, so that its own columns may have any names.
    found = docs.select(F.struct("*").alias("doc"), language.language(network, F.col("text")).alias("found"))
    kept = found.filter((F.col("found.lang_pred") != "und") & (F.col("found.score") >= 0.3))
    lang = F.coalesce("doc.lang", "found.lang_pred").alias("lang")
    return kept.select(*[lang if x == "lang" else F.col("doc")[x].alias(x) for x in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row, the one with the smallest doc_id, of each group of near duplicates; rows without a doc_id come last.

    Rows are told apart by a number of their own, as a doc_id may be repeated, with the same text or another.
    """
    use_small_batches(spark)
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    place = F.struct(F.col("doc.doc_id").isNull().alias("unknown"), "doc.doc_id", "row")
    found = simhash.near_duplicates(rows.select(place.alias("doc_id"), "doc.text"), width=3, most_bits=3)
    copies = found.filter("doc_id.row != component_id.row").select("doc_id.row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind in brackets, and ``n_chars`` counted anew."""
    use_small_batches(spark)
    return docs.withColumn("text", personal_data.masked(F.col("text"))).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequences of 2048 tokens: the token ids of each piece of a document, and where in a sequence they lie."""
    use_small_batches(spark)
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), 2048, with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored in the shared folder."""
    folder = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = queries.table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
