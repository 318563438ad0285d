"""Pipeline that turns raw documents into a filtered, deduplicated, weighted and tokenized training set.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve the input schema. Null text is treated as empty, and ids may be null or duplicated.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm import byte_bpe, queries
from edgetally.llm.simhash import drop_near_duplicates
from edgetally.llm.toxicity import drop_toxic
from edgetally.operators.materialize import materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity probability above 0.5, using a model trained on the corpus's labelled documents."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping exactly one row, with the smallest id, per near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target word share, with up to three copies per row. Drop rows without words."""
    return queries.plan_source_mixture(docs).apply(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, returning ``doc_id``, ``source``, the token ``ids`` and ``n_tokens``."""
    encoded = byte_bpe.encode(
        docs,
        queries.load_byte_level_tokenizer(),
        offsets=False,
        keep=["doc_id", "source"],
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result in the shared directory."""
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
