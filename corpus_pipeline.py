"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and is written before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadmart.llm import jaccard_join, language, mixing, packing, toxicity
from roadmart.llm.texts import documents, stored


def _beside(docs: DataFrame, *added: str) -> tuple[DataFrame, dict[str, str]]:
    """The documents with columns renamed that would clash with added ones, and the way back."""
    aside = {name: f"own {name}" for name in added if name in docs.columns}
    return docs.withColumnsRenamed(aside), {new: old for old, new in aside.items()}


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a machine trained on the labelled ones does not find toxic. A null text is kept as an empty one.

    A column of the documents named score comes through unchanged.
    """
    machine = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    beside, back = _beside(docs, "score")
    scored = toxicity.score_toxicity(beside, machine)
    return scored.where(scored.score < toxicity.THRESHOLD).drop("score").withColumnsRenamed(back)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are clearly in one of the languages of the corpus; texts without a letter go.

    Columns of the documents named lang_pred and lang_score come through unchanged.
    """
    beside, back = _beside(docs, "lang_pred", "lang_score")
    found = language.identify_language(beside, language.fit_language(docs))
    kept = found.where((found.lang_pred != language.UNDETERMINED) & (found.lang_score >= language.CERTAIN))
    return kept.drop("lang_pred", "lang_score").withColumnsRenamed(back)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    return jaccard_join.without_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the target mixture; one that is used in two epochs comes twice."""
    return mixing.mix_documents(docs, mixing.document_tree())


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document goes in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
