"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (session, documents, data
folder) and returns the documents that it keeps, with their columns; the last
one returns the packed pieces.  ``run`` writes every step's result as Parquet
below the shared work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.decontamination import find_benchmark_passages
from barsmith.llm.quality_classifier import quality_score, train_quality
from barsmith.llm.repeated_passages import remove_repeated_passages
from barsmith.llm.sequence_packing import pack_documents
from barsmith.llm.simhash import near_duplicates
from barsmith.llm.text_batches import read_text_table
from barsmith.llm.tokenize_texts import default_tokenizer, read_tokenizer
from barsmith.session import remove_work, work_path


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labelled ones.

    Null texts are scored like empty ones.
    """
    score = quality_score(train_quality(docs, read_text_table(spark, root, "labels")))
    return docs.where(score("text") >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Where ids repeat or are null, a stored number tells the rows apart.  A row without an
    id is kept if no other row of its group has one.  All texts without words form one group.
    """
    rows, row = docs, "doc_id"
    total, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if ids < total:
        row, path = unused(docs, "_row"), work_path(spark, "numbered", unique=True)
        docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
        rows = spark.read.parquet(path)
    groups = near_duplicates(rows, row).select(F.col("doc_id").alias("number"), F.col("component_id").alias("group"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    kept = (rows.select(F.col(row).alias("number"), "doc_id").join(groups, "number").groupBy("group")
            .agg(F.min(order).alias("first")).select(F.col("first.number").alias(row)))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; those of which nothing is left go.

    A passage has 400 bytes or over 50 words.  The search finds repeated strings of 240
    bytes, which 51 words fall short of only if they have under four letters on average.
    Null and empty texts stay as they are.
    """
    found = unused(docs, "_passages")
    cut = remove_repeated_passages(docs, 240, into=found, least=400, least_words=51, as_text=True)
    changed = F.col(f"{found}.n_removed") > 0
    text = F.when(changed, F.col(f"{found}.kept")).otherwise(F.col("text"))
    return (cut.withColumn("text", text).withColumn("n_chars", F.when(
                changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .where(~changed | (F.length("text") > 0)).select(*docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items; null and empty texts have none."""
    into = unused(docs, "_found")
    found = find_benchmark_passages(docs, read_text_table(spark, root, "benchmark"), into=into)
    return found.where(F.size(f"{into}.hit_starts") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences; an empty text takes one end token."""
    # Executors still hold memory of the earlier stages, so the encoder gets less.
    return pack_documents(docs, read_tokenizer(default_tokenizer()), remember=100_000)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each result goes once the next is stored."""
    docs = read_text_table(spark, root, "documents")
    path = work_path(spark, "corpus", unique=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
        if number:
            remove_work(spark, f"{path}/{number - 1}")
    return docs
