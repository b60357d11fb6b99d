"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.llm.language_id import keep_known_languages
from gustline.llm.packing import pack_corpus
from gustline.llm.quality import keep_good_quality
from gustline.llm.simhash import keep_one_of_each_group
from gustline.llm.storage import materialize
from gustline.llm.substring_dedup import cut_repeats

#: Each stage takes (spark, documents, tables_dir) and works on all that the one before kept.
STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; every result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
