"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes the session, the documents that its predecessor kept and the
folder of the corpus tables.  Its result is written and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm.decontamination import remove_contaminated
from shelfscope.llm.packing import pack_documents
from shelfscope.llm.personal_data import mask_personal_data
from shelfscope.llm.quality_rules import keep_good_documents
from shelfscope.llm.simhash_dedup import keep_one_of_each_group
from shelfscope.llm.tables import new_folder, read

STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the kept documents, packed into sequences."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
