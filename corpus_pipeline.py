"""From raw documents to token ids: filter, deduplicate, mask, mix and encode a corpus.

Every stage takes the whole table that the stage before it wrote and returns the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.llm import bpe, mixing, personal_data, similar_texts, toxicity
from trueup.llm.tables import load
from trueup.operators.joins import sized_broadcast
from trueup.operators.lineage import materialize
from trueup.sources.sinks import new_run_folder, tables_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    return toxicity.remove_toxic(docs, toxicity.fit(docs, load(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of similar ones; none without a doc_id."""
    groups = similar_texts.similar_documents(docs)
    # copies are few, so their ids go to the texts and no text has to be moved
    copies = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first")).where("not first")
    return docs.where("doc_id is not null").join(sized_broadcast(materialize(copies.select("doc_id"))), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return personal_data.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents and pieces of them, drawn so that sources have their target shares."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token_ids (little-endian unsigned 32-bit integers), n_tokens and the text they decode to, of every row."""
    return bpe.encode_documents(docs, bpe.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; each stage's rows are kept as a table of the run."""
    folder = new_run_folder(tables_root(spark), "corpus")
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
