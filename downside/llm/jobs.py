"""Jobs over the corpus tables of a folder: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downside.llm.bpe import decode, encode, read_vocabulary
from downside.llm.exact_copies import exact_copies
from downside.llm.licenses import scan_licenses
from downside.llm.mixing import mix_sources
from downside.llm.near_duplicates import near_duplicates
from downside.llm.quality import fit_quality, score_quality
from downside.llm.repeated_text import repeated_passages
from downside.llm.repetition import repetition
from downside.llm.samples import held_out
from downside.llm.shared import table
from downside.llm.toxicity import fit_toxicity, score_toxicity
from downside.llm.vector_search import top_matches
from downside.llm.whitening import fit_whitening, whiten


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 80% of their four-word shingles, and which one to keep."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that repeat earlier text, with their offsets."""
    return repeated_passages(table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mix_sources(table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's BPE ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    decoded = decode(encode(table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def _judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    return _judged(score_toxicity(docs, fit_toxicity(docs, table(spark, tables_dir, "labels"))), 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    return _judged(score_quality(docs, fit_quality(docs, table(spark, tables_dir, "labels"))), 0.3)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product of whole-number components."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    infinite = F.lit(float("inf"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    # floor() would hold large components at the limits of 64 bits
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < 1e15, F.floor(x * 256).cast("double")).otherwise(x * 256))
    vectors = vectors.where(finite).select("vec_id", whole.alias("values"))
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)


def repetitive_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's repetition measures and whether the rules keep it."""
    return repetition(table(spark, tables_dir, "documents"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions of every document."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, the one that stays, and its text's digest."""
    docs = table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_copies(docs, ["text_sha256"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """Every embedding, in whole 256ths, along the main axes of all distinct ones; one row per axis."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    infinite = F.lit(float("inf"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    vectors = vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x * 256)).alias("values"))
    model = fit_whitening(vectors, components)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
