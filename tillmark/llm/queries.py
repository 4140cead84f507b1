"""Queries that run the corpus operators with production settings on the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, log2, sha2

from tillmark.llm import toxicity
from tillmark.llm.decontamination import with_contamination
from tillmark.llm.embedding_dedup import find_embedding_duplicates
from tillmark.llm.frames import utf8
from tillmark.llm.line_dedup import drop_repeated_lines
from tillmark.llm.mixing import with_copies, word_count
from tillmark.llm.ngram_jaccard import jaccard_join
from tillmark.llm.quality import compute_quality_scores
from tillmark.llm.sharding import with_shards
from tillmark.llm.token_counts import with_token_counts
from tillmark.llm.url_filters import Rule, looks_like_junk, with_url_verdicts
from tillmark.sources.inputs import read_table
from tillmark.sources.scratch import materialize_with_shuffle_cleanup

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
MIX_CONFIG = {"weights": (5, 2, 1), "volume": 1.5, "most_copies": 2}


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL for the named query. Not every query has reference SQL."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def record_size() -> Column:
    """Return a document's size in a shard, in bytes, including record overhead."""
    return length(utf8("text")).cast("bigint") + RECORD_OVERHEAD_BYTES


def shard_documents(docs: DataFrame, size: Column) -> DataFrame:
    """Assign documents to the production shards by language, source and log-scaled size."""
    return with_shards(docs, ["lang", "source", log2(size)], size, shards=NUM_SHARDS)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.train_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_join(read_table(spark, data_dir, "documents"), n=3, threshold=0.9)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark items, flagging an overlap of 5% or more."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the junk rate of its path template."""
    pages = read_table(spark, data_dir, "pages")
    # Materialize the labels so that each page's markup is stripped only once.
    urls = materialize_with_shuffle_cleanup(
        pages.select("page_id", "url", looks_like_junk(col("html")).alias("junk"))
    )
    verdicts = with_url_verdicts(urls, col("junk"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "junk_purity"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size."""
    docs = read_table(spark, data_dir, "documents")
    records = docs.select(
        "doc_id",
        "lang",
        "source",
        record_size().alias("size"),
        crc32(utf8("text")).alias("crc"),
    )
    return shard_documents(records, col("size")).selectExpr(
        "doc_id",
        "size",
        "crc AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vectors within each label that have a cosine similarity of 0.98 or more."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.with_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_windows",
        "n_flagged",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those in the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    meets_threshold = col("score") >= QUALITY_THRESHOLD
    return compute_quality_scores(
        read_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        meets_threshold.cast("int").alias("predicted"),
        meets_threshold.alias("kept"),
        "content_score",
        "metadata_score",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, cache_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = with_token_counts(docs, TOKENIZER, cache_dir=cache_dir)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    # Materialize the sizes because a global sort reads its input twice.
    sizes = materialize_with_shuffle_cleanup(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = with_copies(sizes, size=col("size"), **MIX_CONFIG)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )
