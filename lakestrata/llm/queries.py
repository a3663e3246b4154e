"""The operators applied to a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.decontamination import benchmark_overlap
from lakestrata.llm.dialogues import perspectives
from lakestrata.llm.fill_middle import fill_in_middle, framed
from lakestrata.llm.near_duplicates import near_duplicates
from lakestrata.llm.pieces import encode_and_decode, ids_digest
from lakestrata.llm.pseudonyms import pseudonymise
from lakestrata.llm.reputation import Rule, judge_urls
from lakestrata.llm.scoring import score_texts
from lakestrata.llm.secrets import find_secrets
from lakestrata.llm.spelling import count_words, spelling_variants
from lakestrata.llm.syncmers import edited_fingerprints
from lakestrata.llm.token_counts import count_tokens
from lakestrata.llm.toxicity import learn_lexicon, toxicity


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie inside ten consecutive words of a test item, and the items they come from."""
    found = benchmark_overlap(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids, and digest of the text decoded from them, for each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents tied together by shingle sets of 85 % similarity or more, and which one of each group to keep."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), 85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, learned from the labels of four fifths of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms"
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced, and how many were."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, os.environ.get("PSEUDONYM_KEY", "").encode())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow, by rules and host reputation. A page is bad where its label says toxic or of low quality."""
    outcomes = spark.read.parquet(f"{folder}/labels.parquet").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad")
    )
    rules = [
        Rule("allow", "com/"),
        Rule("block", "example.com/en/"),
        Rule("allow", "www.example.com/en/"),
        Rule("block", "net/es/"),
        Rule("block", "net/fr/"),
    ]
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), outcomes, rules)


def syncmer_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they change when half a text is overwritten."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its participants."""
    return perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document, how many of each kind, and a digest of those that follow a fixed pattern."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    patterned = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(patterned), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with their more frequent neighbours, where one word in 97 has lost a letter."""
    return spelling_variants(count_words(spark.read.parquet(f"{folder}/documents.parquet"), drop_letter_one_in=97))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """A fill-in-the-middle example from each document, as digests."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(framed(docs), seed=42).drop("output")
