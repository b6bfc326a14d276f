"""Pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from martloom.llm import stages

STAGES = [
    ("quality_rules", stages.drop_poor_documents),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_duplicates", stages.drop_near_duplicates),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, which must also contain ``labels``."""
    return stages.run_stages(spark, sf_dir, STAGES)
