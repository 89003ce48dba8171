"""Jobs that run each training-data operator over the tables of one folder."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgate.llm import ann, bpe, chat, langid, licenses, merkle, mixing, packing, periodic, pii, quality, simhash, warc
from staffgate.llm.text import whole, word_count
from staffgate.runtime import fresh_dir, materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts, whether it fails a base rule, and the filter's verdict."""
    judged = quality.judge(_table(spark, folder, "documents").select("doc_id", "text"), quality.style_rules())
    failed = quality.too_short(F.col("n_words")) | quality.too_repetitive(F.col("n_repeat_words"), F.col("n_words"))
    return quality.measure(judged).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words to take of every document so that sources reach their target shares."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(whole()).alias("size"))
    mixed = mixing.take(materialize(docs, "sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents")
    coded = docs.select("doc_id", bpe.round_trip(F.col("text"), bpe.SharedCodec(spark)).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = langid.learn(docs.where(~held_out), langid.load_pieces())
    found = docs.select("doc_id", held_out.alias("held_out"), langid.identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors by inner product of every twentieth vector."""
    return ann.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed archives and list the records read back from them."""
    pages = _table(spark, folder, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = warc.write_archives(warc.with_revisits(pages, "record_id", "payload"), fresh_dir(spark, "warc"), date)
    records = warc.read_archives(archives).withColumnRenamed("record_id", "page_id")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows and describe what is read back from these."""
    codec = bpe.SharedCodec(turns.sparkSession)
    windows = materialize(chat.format_windows(turns, lambda text: F.size(bpe.encode(text, codec))), "chat")
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInPandas(
        chat.digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement found in the documents, with its closest template."""
    found = licenses.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "license", "dice", "passage")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the patterns' finds, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", pii.find(F.col("text"), pii.learn(docs), spark).alias("found"))
    by_pattern = F.filter("found", lambda span: span["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(by_pattern, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def manifest_audit(received: DataFrame) -> DataFrame:
    """A Merkle tree over documents, by language, and whether each document's received copy leads to its root.

    ``received_n_chars`` is the length that arrived with a document's copy; all else arrived as it was.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    audited = merkle.audit(received, "doc_id", "lang", columns, {"n_chars": "received_n_chars"})
    return audited.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root", "verified",
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the longest one, and digests of all and of the text without the repeats."""
    found = docs.select("doc_id", periodic.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"),
    )))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    described = found.withColumn("longest", longest)
    return described.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes when documents are packed into training sequences."""
    docs = _table(spark, folder, "documents").select("doc_id", packing.pieces(F.col("text")).alias("pieces"))
    last = F.element_at("pieces", -1)
    cut = docs.select("doc_id", (last["start"] + last["length"]).alias("doc_tokens"), F.inline("pieces"))
    pieces = cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces, ["doc_id", "start"])
