"""From raw documents to training tokens, in stages that each write their result for the next one.

Toxic documents go first, then exact copies, then near copies (one document of each group stays). What is left is
mixed to the target weight of each source, where a document may be taken twice, and encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortica.llm.byte_pairs import default_tokenizer, encode_documents
from cohortica.llm.exact_copies import without_copies
from cohortica.llm.simhash import without_near_duplicates
from cohortica.llm.source_mix import mix
from cohortica.llm.tables import run_folder, written
from cohortica.llm.toxicity import without_toxic
from cohortica.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the table ``labels``, does not reject."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by fingerprints of three-word shingles that differ in at most two bits."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of its source takes it."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
