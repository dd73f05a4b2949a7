"""Prepares a corpus of documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder of tables)`` and returns the documents it
keeps; all but the last keep the columns of ``documents``.  ``run`` stores each
stage's result as Parquet and hands the stored table to the next one.

Repeated rows are treated alike until near-duplicates are dropped, where one of them stays.
An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrorank.llm import jaccard, langid, linededup, mixing, pieces
from astrorank.operators.materialize import materialize
from astrorank.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents in no language and set ``lang`` to the language found.

    The model learns from the labelled rows of ``docs``.  Without any, no
    language is known, and every document that holds text stays as it is.
    """
    model = langid.train(docs)
    if not model.languages:
        return docs.where(F.length("text") > 0)
    found = docs.withColumn("_found", langid.predicted(spark, model, F.col("text")))
    return found.where(F.col("_found.lang_pred") != langid.UNKNOWN).select(
        *[F.col("_found.lang_pred").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut line runs that an earlier document has; documents left without text go."""
    cleaned = linededup.without_repeated_lines(docs)
    size = F.when(F.col("lines_deleted") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return (cleaned.where((F.col("lines_deleted") == 0) | (F.length(F.trim("text")) > 0))
            .withColumn("n_chars", size).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id stays.

    Where ids are null or repeated, rows are numbered instead, and one row of each group
    stays.  So a row goes only for its own text, and of identical rows one stays.
    """
    columns, key = docs.columns, "doc_id"
    if docs.groupBy(key).count().where("count > 1 or doc_id is null").take(1):
        docs, key = materialize(docs.distinct().withColumn("row_number", F.monotonically_increasing_id())), "row_number"
    groups = jaccard.similar_documents(docs, key=key)
    copies = groups.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(copies, key, "left_anti").select(*columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Choose documents by the target weights of domains, languages and sources.

    Nine tenths of the tokens are kept and no document is used twice, so that
    ``doc_id`` stays a key.
    """
    tagged = docs.withColumn("domain", mixing.domain_of())
    return mixing.mix(tagged, mixing.WEIGHTS, mixing.LEVELS, share=0.9, max_epochs=1).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The piece ids of every remaining document."""
    return pieces.encoded(docs, pieces.model_bytes())


STAGES = [
    ("language ID", identify_language),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the encoded corpus."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base))
    return docs
