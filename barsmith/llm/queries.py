"""The text operators applied to whole tables; each takes (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.decontamination import contamination_report, find_benchmark_passages
from barsmith.llm.importance_resampling import (bucket_counts, bucket_gains, draw_documents,
                                                weigh_documents)
from barsmith.llm.language_id import predict_language, train_language_id
from barsmith.llm.language_model import score_texts, train_word_model
from barsmith.llm.pair_index_bpe import decoded_text, encode_texts
from barsmith.llm.quality_classifier import score_quality, train_quality
from barsmith.llm.repeated_passages import remove_repeated_passages
from barsmith.llm.samples import fold
from barsmith.llm.sequence_packing import pack_documents
from barsmith.llm.simhash import near_duplicates
from barsmith.llm.text_batches import read_text_table
from barsmith.llm.token_files import document_checksums, read_token_files, write_token_files
from barsmith.llm.tokenize_texts import default_tokenizer, read_tokenizer
from barsmith.session import work_path


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's checksum."""
    path = work_path(spark, "token_files", unique=True)
    write_token_files(read_text_table(spark, root, "documents"), path,
                      read_tokenizer(default_tokenizer()))
    return document_checksums(read_token_files(spark, path))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack_documents(read_text_table(spark, root, "documents"),
                          read_tokenizer(default_tokenizer()))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which words of every document repeat ten words of a benchmark item."""
    return contamination_report(find_benchmark_passages(
        read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a third of the ids is held out from training."""
    docs = read_text_table(spark, root, "documents")
    labels = read_text_table(spark, root, "labels").where(fold() != 1)
    return (score_quality(docs, train_quality(docs, labels))
            .withColumn("held_out", fold() == 1).select("doc_id", "held_out", "score", "predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a third of the ids is held out from training."""
    docs = read_text_table(spark, root, "documents")
    return (predict_language(docs, train_language_id(docs.where(fold() != 1)))
            .withColumn("held_out", fold() == 1).select("doc_id", "held_out", "lang_pred", "score"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Link all documents whose 64-bit fingerprints differ in at most three bits."""
    return near_duplicates(read_text_table(spark, root, "documents"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a language model; a seventh of the ids is held out from training."""
    docs = read_text_table(spark, root, "documents")
    held_out = fold(folds=7) == 2
    return (score_texts(docs, train_word_model(docs.where(~held_out)))
            .withColumn("held_out", held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Remove every passage of 400 bytes that occurs elsewhere; counts and a digest of what is left."""
    made = remove_repeated_passages(read_text_table(spark, root, "documents").select("doc_id", "text"))
    return made.select("doc_id", "passages.n_bytes", "passages.n_removed", "passages.n_spans",
                       F.sha2("passages.kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw the twentieth of all documents that is most like the benchmark texts."""
    docs = read_text_table(spark, root, "documents")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(read_text_table(spark, root, "benchmark")))
    return draw_documents(weigh_documents(docs, gains)).select(
        "doc_id", "n_features", "weight", "score", "rank")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into token ids, decode them again, and return digests of both."""
    tokenizer = read_tokenizer(default_tokenizer())
    encoded = encode_texts(read_text_table(spark, root, "documents"), tokenizer)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded_text("ids", tokenizer).cast("binary"), 256).alias("decoded_sha256"))
