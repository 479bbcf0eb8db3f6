"""Queries that run each operator on a folder of corpus tables with production parameters."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import tables
from cartcast.llm.batches import null_to_empty
from cartcast.llm.bpe import BytePairCodec
from cartcast.llm.chat import DEFAULT_TEMPLATE, format_chats
from cartcast.llm.decontamination import LEAKS, find_leaks
from cartcast.llm.jaccard_join import cluster_by_jaccard
from cartcast.llm.page_differencing import extract_main_text
from cartcast.llm.quality import QualityModel
from cartcast.llm.secret_scan import ENTROPY, KNOWN_SECRET_PATTERNS, find_secret_spans
from cartcast.llm.segmentation import count_words
from cartcast.llm.sharding import assign_shards
from cartcast.llm.top_k import quantize, top_inner_products
from cartcast.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from cartcast.sources.inputs import InputFolder

NUM_SHARDS = 16
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
VOCABULARY_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.5
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    inputs = InputFolder(spark, sf_dir)
    leaks = F.col(LEAKS)
    docs_with_leaks = find_leaks(
        inputs.read(tables.DOCUMENTS), inputs.read(tables.BENCHMARK)
    )
    return docs_with_leaks.select(
        "doc_id",
        (F.size(leaks) > 0).alias("contaminated"),
        F.size(leaks).alias("n_items"),
        F.coalesce(F.array_max(leaks["similarity"]), F.lit(0.0)).alias("similarity"),
        _join_with_commas(leaks["item_id"]).alias("items"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(InputFolder(spark, sf_dir).read(tables.PAGES))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts adjacent.

    A document's size is its UTF-8 length plus one terminator byte. ``grown_shard`` is null because
    adding a shard changes all shard boundaries when balancing by bytes.
    """
    text = null_to_empty("text").cast("binary")
    doc_sizes = (
        InputFolder(spark, sf_dir)
        .read(tables.DOCUMENTS)
        .select(
            "doc_id",
            (F.length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    sharded = assign_shards(
        doc_sizes, F.col("size"), ["doc_id"], NUM_SHARDS, group=F.col("text_hash")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify page URLs as allowed or blocked, segmenting names by word counts from all pages."""
    pages = InputFolder(spark, sf_dir).read(tables.PAGES)
    word_counts = count_words(pages, F.regexp_replace("html", _MARKUP_PATTERN, " "))
    classified = classify_urls(pages.select("page_id", "url"), URL_RULES, word_counts)
    return classified.drop("url").withColumn("words", F.array_join("words", " "))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents at an 85% Jaccard similarity threshold on 4-word shingles."""
    docs = InputFolder(spark, sf_dir).read(tables.DOCUMENTS)
    clusters = cluster_by_jaccard(docs, shingle_words=4, percent=85)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern secrets, plus all detected spans."""
    docs = InputFolder(spark, sf_dir).read(tables.DOCUMENTS)
    scanned = docs.select("doc_id", find_secret_spans("text").alias("found"))

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")

    def serialize_spans(spans: Column) -> Column:
        return _join_with_commas(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    pattern_spans = F.filter("found", lambda span: span["kind"] != ENTROPY)
    return scanned.select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in KNOWN_SECRET_PATTERNS
        ),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return counts and digests for each.

    A digest covers a whole conversation, so the rare multi-segment ones are reassembled first.
    """
    template = DEFAULT_TEMPLATE
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed = (
        format_chats(turns, template)
        .withColumn("turns", template.read_turns(formatted))
        .withColumn("said", F.array_join(lines, ""))
        .withColumn("loss", template.read_loss_text(formatted, F.col("loss_spans")))
    )

    def compute_digest(text_col: str) -> Column:
        segments = F.collect_list(
            F.when(~F.col("is_whole"), F.struct("segment", "part", text_col))
        )
        segments_digest = F.sha2(
            F.array_join(F.sort_array(segments)[text_col], ""), 256
        )
        return F.coalesce(
            F.max(F.when(F.col("is_whole"), F.sha2(text_col, 256))), segments_digest
        )

    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest("said").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        compute_digest("loss").alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantized to 1/256."""
    embeddings = InputFolder(spark, sf_dir).read(tables.EMBEDDINGS)
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = InputFolder(spark, sf_dir).read(tables.DOCUMENTS)
    tokenized = docs.select(
        "doc_id", load_codec(tokenizer_dir).round_trip("text").alias("coded")
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(_join_with_commas(F.col("coded.ids")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted without the held-out third of labels."""
    docs = InputFolder(spark, sf_dir).read(tables.DOCUMENTS)
    score = fit_quality_model(spark, docs, sf_dir).score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> QualityModel:
    """Fit a quality model on the folder's labels, holding out a third for evaluation."""
    labels = InputFolder(spark, sf_dir).read(tables.LABELS)
    return QualityModel.fit(docs, labels.where(~_is_held_out()))


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return BytePairCodec.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _join_with_commas(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")
