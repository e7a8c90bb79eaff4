"""The corpus operators applied to the tables of a data folder, each as a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.llm import fingerprints, language, licenses, lines, mixing, negatives, neighbours, packing, quality, secrets, simhash, toxicity, whitening
from auditkit.llm.labelled import all_labelled, draw_labelled
from auditkit.llm.vectors import fixed_point


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the share that is never learned from, by hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document, linked at three bits or fewer."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive fingerprint of every document and of an edited form, with their likeness."""
    rows = fingerprints.compare_with_edits(_documents(spark, data_dir))
    return rows.select("doc_id", "n_chars", "edited_sha256", fingerprints.to_hex(F.col("fingerprint")).alias("fingerprint"),
                       fingerprints.to_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                       "near_edited", "near_next")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by named kind, a digest of their places, and all spans."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("named_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    everything = F.array_sort(F.transform(F.concat("named_secrets", "random_strings"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, [*secrets.NAMED_PATTERNS, "random"])), s["kind"]).alias("rank"),
        s["kind"].alias("kind"), s["end"].alias("end"))))
    return found.select("doc_id", *map(count, secrets.NAMED_PATTERNS),
                        F.sha2(secrets.describe(F.col("named_secrets")), 256).alias("base_sha256"),
                        secrets.describe(everything).alias("spans"), F.size("random_strings").alias("n_random"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: identifiers, scores and passages."""
    found = licenses.find_licenses(_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "licenses", F.size("licenses").alias("n_licenses"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has, exactly or with one word changed."""
    return lines.drop_repeated_lines(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading order of all documents with sources evened out, none read more than twice and none left out."""
    docs = _documents(spark, data_dir).select("doc_id", "source", "text")
    return mixing.mix(docs, max_passes=2.0).select("doc_id", "source", "mix_pass", "mix_position")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents, by hash of the id, is never learned from."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = _held_out(4, 2)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = toxicity.train(all_labelled(docs, labels, "toxic"))
    return toxicity.score(docs, model, output="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents, by hash of the id, is never learned from."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = _held_out(3, 1)
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, whether it fails the base rules, and whether it is kept."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = quality.train(draw_labelled(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "quality", max_rows=4_000))
    return quality.rate(docs, model).select("doc_id", *[F.col("quality").getField(c).alias(c) for c in (*quality.COUNTS, "base_failed", "kept", "probability")])


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens.

    ``tokenizer_dir`` holds the vocabulary file; by default the environment variable TOKENIZER_DIR names it.
    Its end-of-text marker is one token also where it stands in a text.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(_documents(spark, data_dir), ranks, special_tokens={"<|endoftext|>": 50256})


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its labelled neighbours; a fifth of the documents, by hash of the id, is never learned from."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = _held_out(5, 0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = neighbours.train(draw_labelled(docs, labels, "quality", max_rows=6_000))
    return neighbours.score(docs, model, output="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on its first eight principal components, scaled to variance 1: a row for each of them."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", fixed_point(F.col("embedding"), scale=1024, offset=100_000).alias("vector")).where("vector is not null")
    model = whitening.fit(vectors, components=8)
    rows = whitening.whiten(vectors, model).select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("at", "whitened"))
    shares = F.array(*map(F.lit, map(float, model.explained))).cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of a hundredth of the embeddings, for the five nearest of the same label each.

    A seventh of the labels, by id, is moved to the next class first.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        fixed_point(F.col("embedding"), scale=256, bits=28).alias("vector"))
    return negatives.mine(rows, rows.where(F.col("id") % 100 == 0), positives=5, negatives=5, percent=(80, 100))
