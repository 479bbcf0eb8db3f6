"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes the previous stage's output and the directory containing the labels and the
benchmark. All stages but the last preserve their input columns, including any extra ones. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.decontamination import drop_contaminated
from cartcast.llm.jaccard_join import drop_near_duplicates
from cartcast.llm.queries import QUALITY_THRESHOLD, fit_quality_model, load_codec
from cartcast.llm.secret_scan import redact, find_secret_spans
from cartcast.llm.tables import BENCHMARK, DOCUMENTS
from cartcast.runtime import new_scratch_path
from cartcast.sources.inputs import InputFolder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty texts.

    Identical texts get the same result, and documents scoring exactly 0.5 are kept.
    """
    return docs.where(
        fit_quality_model(spark, docs, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 80% over 5-word shingles. Duplicate
    rows are kept once, null ids sort last, and texts without words are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, InputFolder(spark, sf_dir).read(BENCHMARK))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    masked = docs.withColumn("text", redact(F.col("text"), find_secret_spans("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text, treating null as empty."""
    text = F.coalesce("text", F.lit("")).alias("text")
    encoded = docs.select(
        "doc_id", text, load_codec().round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == F.col("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a Parquet directory named after it under ``output``, which defaults to a new
    path in the cluster's shared scratch directory. Fails if a stage's directory already exists.
    """
    output = output or new_scratch_path(spark)
    docs = InputFolder(spark, sf_dir).read(DOCUMENTS)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
