"""From raw documents to token ids: filter, de-duplicate, redact, mix and encode a corpus.

Every stage takes the session, the documents that the stage before it kept and the folder of the
source tables, and returns a DataFrame; all but the last keep the columns of ``documents``, and any other columns. ``run`` writes
each stage's result to the shared work folder and starts the next one from there.

All stages read whole texts of any length and treat a NULL text as an empty one. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgate.llm import bpe, mixing, pii, quality, simhash
from staffgate.llm.text import whole, word_count
from staffgate.runtime import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Repeated rows are judged alike."""
    judged = quality.judge(docs.select("text", F.struct("*").alias("document")))
    return judged.where("rejected_by is null").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, and one row of each id.

    Documents without an id can't stand for a group, and all of them stay.
    """
    groups = simhash.near_duplicates(docs.where("doc_id is not null"))
    kept = docs.join(groups.where("doc_id = component_id"), "doc_id", "left_semi").select(*docs.columns)
    return kept.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind. Texts without any, NULL ones included, stay as they are."""
    redacted = docs.withColumn("text", pii.redact(F.col("text"), pii.learn(docs), spark))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares. Documents without an id are taken once."""
    named = docs.where("doc_id is not null")
    sizes = materialize(named.select("doc_id", "source", word_count(whole()).alias("size")), "sizes")
    taken = mixing.take(sizes).where("copies > 0")
    repeats = taken.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    mixed = named.select("doc_id", F.struct(*docs.columns).alias("document")).join(repeats, "doc_id").select("document.*")
    return mixed.unionByName(docs.where("doc_id is null"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids; a NULL text has none."""
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), bpe.SharedCodec(spark)).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
