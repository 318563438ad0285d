"""Queries that run each operator with production settings on a corpus directory of Parquet tables.

* ``documents``: ``doc_id``, ``text`` and ``source``.
* ``labels``: ``doc_id`` and ``toxic``, for a subset of the documents.
* ``pages``: ``page_id``, ``url`` and ``html``.
* ``embeddings``: ``vec_id``, ``embedding`` and ``label``.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm import byte_bpe
from edgetally.llm.embedding_dedup import cluster_embeddings
from edgetally.llm.maxent import score_texts, train_language_model
from edgetally.llm.mixing import Mixture, plan_mixture
from edgetally.llm.neighbours import build_index, nearest_neighbours
from edgetally.llm.simhash import cluster_by_simhash
from edgetally.llm.source_flow import source_key
from edgetally.llm.token_frames import read_token_frames, write_token_frames
from edgetally.llm.tokenizing import resolve_tokenizer_path
from edgetally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from edgetally.llm.url_filter import Rule, filter_urls
from edgetally.llm.warc import chunk_pages, list_archives, read_chunks, write_archives
from edgetally.operators.lookups import join_lookup
from edgetally.sources.storage import scratch_path
from edgetally.sources.warehouse import table_path

# Reference DuckDB SQL for some of the queries, with each file named after its query.
SQL_DIR = Path(__file__).with_name("sql")

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Hostname keywords that indicate gambling, pornography, drug sales or spam.
BLOCKED_HOST_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Mixture weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

END_OF_DOCUMENT_ID = 1


def load(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read one table from a corpus directory."""
    return spark.read.parquet(table_path(corpus, name))


def is_held_out(num_folds: int) -> Column:
    """Test whether ``doc_id`` hashes to the holdout fold, one of ``num_folds``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Fit the toxicity model on 80% of the labelled documents."""
    return fit_toxicity(
        load(spark, corpus, "documents"),
        load(spark, corpus, "labels").filter(~is_held_out(5)),
    )


def plan_source_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture the size of ``docs``, weighted by ``SOURCE_WEIGHTS``, using each document up to three times."""
    weight_index = (F.col("position") % len(SOURCE_WEIGHTS)).cast("int")
    return plan_mixture(
        docs, F.array("source"), F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index)
    )


def load_byte_level_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Return the definition of the byte-level tokenizer with 50,000 merges."""
    return byte_bpe.tokenizer_from_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document with a maximum-entropy model and a unigram baseline, trained on 90% of the documents."""
    docs = load(spark, corpus, "documents")
    model = train_language_model(docs.filter(~is_held_out(10)))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Write every page to WARC archives, then read them back and return each record's metadata."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(chunk_pages(load(spark, corpus, "pages")), archive_dir)
    records_df = (
        read_chunks(list_archives(spark, archive_dir))
        .filter("is_last")
        .withColumn("chunks", F.col("chunk_no") + 1)
    )
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "chunks",
    )


def stored_token_ids(spark: SparkSession, corpus: str) -> DataFrame:
    """Write every document's token ids to seekable files, then read them back and return offsets and checksums."""
    frames_dir = scratch_path(spark, "token-frames")
    tokenizer = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    write_token_frames(
        load(spark, corpus, "documents"), frames_dir, tokenizer, END_OF_DOCUMENT_ID
    )
    tokens_df = read_token_frames(spark, frames_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster the embeddings within each label, linking pairs with a cosine similarity of at least 0.98."""
    return cluster_embeddings(load(spark, corpus, "embeddings"), threshold=0.98)


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return every document's toxicity probability and the passages that contribute to it."""
    scored_df = score_toxicity(
        load(spark, corpus, "documents"), train_toxicity_model(spark, corpus)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def simhash_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster documents by the SimHash of their three-word shingles, linking pairs within Hamming distance 2."""
    clusters_df = cluster_by_simhash(
        load(spark, corpus, "documents"), shingle_words=3, max_bits=2
    )
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    return nearest_neighbours(
        build_index(load(spark, corpus, "embeddings")), F.col("vec_id") % 100 == 0, k=10
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block every page's URL by ``URL_RULES``, falling back to its host's position in the link graph."""
    return filter_urls(load(spark, corpus, "pages"), URL_RULES, BLOCKED_HOST_WORDS)


def byte_level_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of the token ids and decoded text."""
    return byte_bpe.round_trip(
        load(spark, corpus, "documents"), load_byte_level_tokenizer()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("ends", F.lit(-1))).alias("last_offset"),
    )


def mixed_sources(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words a weighted source mixture takes from each document, with its source's target."""
    mixture = plan_source_mixture(load(spark, corpus, "documents"))
    selection_df = mixture.selection().withColumn("key", F.to_json("sources"))
    joined_df = join_lookup(
        selection_df, mixture.sources.withColumn("key", source_key()), ["key"]
    )
    return joined_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
