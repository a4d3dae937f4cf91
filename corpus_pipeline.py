"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage gets what the one before it kept, written to Parquet and read again.
All but the last return the columns of ``documents``. Run it with
``run(spark, data_dir)``, where ``data_dir`` holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import line_dedup, mixing, piece_tokens, repetition, simhash
from storepulse.llm.words import send_few_texts
from storepulse.session import new_workspace
from storepulse.sources.tables import table_path


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    send_few_texts(spark)
    return docs.where(repetition.repetition(F.col("text"))["kept"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those with no other line go."""
    send_few_texts(spark)
    cleaned = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & ~F.coalesce(F.col("text"), F.lit("")).rlike(r"\S")
    return cleaned.where(~emptied).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    send_few_texts(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents, left out or repeated so that sources have their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, source, n_tokens, ids): SentencePiece ids, packed as little-endian unsigned 32-bit integers."""
    send_few_texts(spark)
    ids = docs.select("doc_id", "source", piece_tokens.encode_pieces(F.col("text")).alias("ids"))
    return ids.select("doc_id", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_unrepetitive),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    place = new_workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
