"""From a table of documents to packed training sequences.

Every stage takes (spark, documents, folder of stored tables) and works on all that the one before it kept. Each result
is written as Parquet and read again, so a lost executor repeats part of one stage at most. All stages but the last
return the columns they were given. They travel in one struct, so that none can clash with an operator's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.jobs import MIX_WEIGHTS, mix_levels, stored
from cohortlab.llm.mixing import mix_sources
from cohortlab.llm.order_minhash import near_duplicate_classes
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.passages import remove_repeated_passages
from cohortlab.llm.quality import judge_quality
from cohortlab.llm.storage import saved

MIX_SHARE = 0.9  # of the tokens that reach the mix; what is left over lets sources be held to their weights


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject. Null and empty texts go."""
    judged = judge_quality(docs.select("doc_id", "text", F.struct("*").alias("document")), carry=["document"])
    return judged.where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates. Rows without an id stay."""
    copies = saved(near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur elsewhere out of the texts. Documents of which no word is left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    named = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("document"))
    cut = remove_repeated_passages(named, carry=("document",)).where("n_removed < n_words")
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[own.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Hold domains, languages and sources to their share of tokens. Every document is used once at most."""
    named = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("document"))
    return mix_sources(named, mix_levels(), MIX_WEIGHTS, share=MIX_SHARE, max_epochs=1, seed=17).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, with the sequence and the offset where each piece lies."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the stored documents through all stages."""
    docs = stored(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
