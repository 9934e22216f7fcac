"""From stored documents to packed training sequences.

Documents of low quality go first, then near duplicates; secrets are masked in
what remains, sources are mixed to their target weights, and the result is
packed.  Each stage's result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rubblemap.llm.frames import stored
from rubblemap.llm.mixing import mix_kept_documents
from rubblemap.llm.packing import pack_kept_documents
from rubblemap.llm.quality import keep_good_documents
from rubblemap.llm.secrets import mask_secrets
from rubblemap.llm.simhash import keep_one_of_each
from rubblemap.sources.layers import read_table

STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mixing", mix_kept_documents),
    ("packing", pack_kept_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
