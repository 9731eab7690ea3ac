"""From raw documents to training sequences, in five stages.

Each stage reads what the one before has written. All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.llm import mixing, near_duplicates, packing, personal_data, toxicity
from sparktally.llm.shared import read_table, saved

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("near duplicates", near_duplicates.drop_near_duplicates),
    ("personal data", personal_data.hide_personal_data),
    ("source mixing", mixing.mix_documents),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
