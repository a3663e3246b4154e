"""Cleans a document table for training, stage by stage.

``STAGES`` lists the stages in order. Each function takes the session, the
documents that its predecessor kept and the folder of the other tables, and
returns the documents with the same columns; the last adds what encoding gives.
``n_chars`` follows the text where a stage changes it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.decontamination import remove_overlap
from lakestrata.llm.near_duplicates import without_near_duplicates
from lakestrata.llm.pieces import encode_and_decode
from lakestrata.llm.pseudonyms import pseudonymise
from lakestrata.llm.toxicity import learn_lexicon, toxicity

#: Probability of the toxic label from which a document goes.
TOXIC = 0.5
#: Documents whose shingle sets are so alike, in percent, count as one.
ALIKE = 80


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are probably toxic, as learned from ``labels``."""
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity(docs, lexicon).where(F.col("score") < TOXIC).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near copies."""
    return without_near_duplicates(docs, ALIKE)


def remove_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of test items out, and drops documents that mostly consist of them."""
    return _with_length(remove_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives personal numbers, dates and addresses pseudonyms under the key in ``PSEUDONYM_KEY``."""
    return _with_length(pseudonymise(docs, os.environ.get("PSEUDONYM_KEY", "").encode()), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text and the text that they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", remove_toxic),
    ("MinHash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_test_passages),
    ("PII", replace_personal_data),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored under the session's shared folder and read again."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    out = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
