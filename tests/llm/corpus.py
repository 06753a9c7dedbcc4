"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import Rows

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that collide with operators' output or internal columns, or that need quoting.
CLASHING_COLUMNS = (
    "shard",
    "SLOT",
    "n_words",
    "kept",
    "size",
    "score",
    "toxic",
    "epoch",
    "licenses",
    "text_hash",
    "count",
    "row",
    "start",
    "path",
    "_result",
    "_range",
    "_task",
    "_copy",
    "_key_source",
    "_key_doc_id",
    "_of_lang",
    "odd.name `x`",
)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


@cache
def prose(
    seed: int, n_words: int, syllables: str = "the an in er on st ly ing ed ou"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> Rows:
    """Return rows covering nulls in every column, blank, short and very long texts, and duplicate rows and ids."""
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\r\n\v\f"),
        make_document(9004, "One"),
        make_document(9005, "1234 ... ́"),
        make_document(9006, "Ünï cödé 漢字 😀 a\0b\r\nÜnï cödé 漢字 😀 a\0b\r\n \n \n"),
        make_document(9007, prose(9007, 60), None, None),
        make_document(9008, prose(9008, 60)),
        make_document(9008, prose(9008, 60)),
        make_document(9009, prose(9009, 60)),
        make_document(9009, prose(9010, 70)),
        make_document(None, prose(9011, 60)),
        make_document(None, None, None, None),
        make_document(-(2**63), prose(9012, 400_000)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[dict], add_clashing_columns: bool = True
) -> DataFrame:
    docs = spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA)).repartition(
        3
    )
    return (
        docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))
        if add_clashing_columns
        else docs
    )
