"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir``
is the corpus directory. Stages read and return only the columns of ``documents``, so extra input columns are
dropped regardless of their names. Empty input produces empty output at every stage, a null id, language or
source is treated as an ordinary value, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm import decontamination, mixing, near_duplicates, quality, sharding
from claimloom.llm.queries import MAX_EPOCHS, N_SHARDS, plan_production_mix, read_table
from claimloom.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source. Duplicate rows are kept."""
    return _select_document_columns(
        quality.drop_low_quality(_select_document_columns(docs))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the smallest by id, per near-duplicate cluster (five-word shingle similarity of at least 80%).

    Texts without words never match and are kept.
    """
    return near_duplicates.drop_near_duplicates(
        _select_document_columns(docs), shingle_words=5, percent=80
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the production mix."""
    docs = _select_document_columns(docs)
    return _select_document_columns(
        mixing.select_documents(docs, plan_production_mix(docs))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``region``, ``rack``, ``shard`` and ``slot``.

    A document sampled twice gets one slot in each half of its shard.
    """
    return sharding.assign_shards(
        _select_document_columns(docs),
        sharding.build_uniform_layout(N_SHARDS),
        passes=MAX_EPOCHS,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _name, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in DOCUMENT_COLUMNS if name in df.columns))
