"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import byte_model, host_reputation, lexical_search, line_dedup, mixing, piece_tokens, quality_model, repetition, secrets, simhash, token_shards
from storepulse.llm.words import send_few_texts
from storepulse.session import new_workspace
from storepulse.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    send_few_texts(spark)
    return spark.read.parquet(table_path(data_dir, name))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text): every document without the lines that repeat earlier ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): SentencePiece ids of every document, and what they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", piece_tokens.round_trip(F.col("text")).alias("t"))
    return docs.select(
        "doc_id",
        (F.octet_length("t.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, source): the words of every document that the mix takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random): secrets in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("s"))
    return docs.select(
        "doc_id",
        "s.n_assign",
        "s.n_access",
        "s.n_hex",
        F.sha2(F.col("s.base_spans").cast("binary"), 256).alias("base_sha256"),
        "s.spans",
        "s.n_random",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): every document as read back from the token shards written for it."""
    path = new_workspace(spark, "token-shards")
    token_shards.write_shards(_table(spark, data_dir, "documents"), path)
    return token_shards.read_documents(spark, path)


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of nearly equal documents."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, score, kept): every document by the weakly supervised quality model, fitted on the same table."""
    docs = _table(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality_model.fit_quality_model(docs).score(F.col("text")).alias("score"))
    return scored.withColumn("kept", F.col("score") >= quality_model.MIN_SCORE)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, counts, shares, base_failed, kept): every document by the rules on repetition."""
    return _table(spark, data_dir, "documents").select("doc_id", repetition.repetition(F.col("text")).alias("r")).select(
        "doc_id", "r.*"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_rate_bound): every page by url rules and host reputation."""
    pages = _table(spark, data_dir, "pages")
    reputations = host_reputation.host_reputations(host_reputation.page_outcomes(pages))
    return host_reputation.judge_urls(pages, reputations)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, rank, doc_id, score): the 20 documents that share most with each benchmark item."""
    return lexical_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, counts, base_score, score): every document by a byte model that knows four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    scores = byte_model.score_texts(docs, ~held_out)
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
