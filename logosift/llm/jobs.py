"""The corpus jobs, each over a whole table of a folder: ``documents``, ``labels`` or ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logosift.llm import language, minhash, packing, personal_data, pieces, quality, repeats, spherical, topk, whitening


def _table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet").select(*columns)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, root, "documents", "doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(~language.held_out()))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier one already has, and where they stood."""
    return repeats.remove_repeats(_table(spark, root, "documents", "doc_id", "text"))


def best_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten rows with the highest integer inner product for every hundredth embedding."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = _table(spark, root, "embeddings", "vec_id", "embedding").where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("v"))
    return topk.top_products(rows, rows.where(F.col("vec_id") % 100 == 0))


def grade_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely than not to have the highest.

    Grades: 0 poor text, 1 fluent but toxic, 2 fluent and clean.
    """
    docs = _table(spark, root, "documents", "doc_id", "text")
    rating = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    labels = _table(spark, root, "labels", "doc_id", "quality", "toxic").where("quality is not null").select(
        "doc_id", rating.alias("grade"))
    model = quality.fit_quality_model(docs.join(labels, "doc_id"), n_grades=3)
    graded = quality.grade(docs, model)
    return graded.select("doc_id", "expected_grade", F.col("tails")[0].alias("p_fluent"),
                         F.col("tails")[1].alias("p_clean"), (F.col("tails")[1] >= 0.5).alias("kept"))


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    encoded = pieces.encode(_table(spark, root, "documents", "doc_id", "text"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, as counts, spans and a digest."""
    return personal_data.span_report(_table(spark, root, "documents", "doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return spherical.near_vectors(_table(spark, root, "embeddings", "vec_id", "embedding"), least=0.95)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in training sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, root, "documents", "doc_id", "text")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return minhash.near_duplicates(_table(spark, root, "documents", "doc_id", "text"), width=4, percent=80)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 leading whitened components of every embedding, its values as whole 64ths."""
    return whitening.whiten(_table(spark, root, "embeddings", "vec_id", whitening.fixed_point("embedding").alias("x")))
