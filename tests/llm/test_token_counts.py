"""Tests that token counts match reference tokenizers and incremental totals match a full recount, even after failures."""

import base64
import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from claimloom.llm.token_counts import TokenRollup
from claimloom.llm.tokenization import BYTE_BPE_PATTERN, Tokenizer
from claimloom.sources.files import SharedPath
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import collect_rows

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_reference_encoder(filename: str):
    if filename.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=vocabulary(filename)
        ).encode
    lines = (
        Path(vocabulary(filename)).with_suffix(".tiktoken").read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def make_changes_df(spark, rows, deleted=False, revision=0):
    return make_documents_df(spark, rows).withColumns(
        {
            "deleted": F.lit(deleted).cast("boolean"),
            "revision": F.lit(revision).cast("int"),
        }
    )


def reference_totals(rows) -> dict:
    encode = load_reference_encoder(BPE_RANKS_FILE)
    doc_counts = Counter()
    token_counts = Counter()
    for row in rows:
        doc_counts[row["source"], row["lang"]] += 1
        token_counts[row["source"], row["lang"]] += len(encode(row["text"] or ""))
    return {
        group_key: (doc_counts[group_key], token_counts[group_key])
        for group_key in doc_counts
    }


def collect_totals(totals_df) -> dict:
    return {
        (row["source"], row["lang"]): (row["n_docs"], row["n_tokens"])
        for row in collect_rows(totals_df)
    }


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path), [Tokenizer(vocabulary(BPE_RANKS_FILE))])


@pytest.mark.parametrize(
    "name", [BPE_RANKS_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    whitespace_texts = ["a    b  ", " it 's\n \n  x   é é", "<|endoftext|> 12  34 !! "]
    docs_df = make_documents_df(
        spark,
        make_edge_case_documents()
        + [make_document(1, text) for text in whitespace_texts],
    )
    encode = load_reference_encoder(name)
    for text, count in docs_df.select(
        "text", Tokenizer(vocabulary(name)).count(F.col("text"))
    ).collect():
        assert count == len(encode(text or ""))


def test_totals_reflect_inserts_updates_and_deletes(spark, rollup):
    initial_docs = [
        make_document(1, prose(1, 30)),
        make_document(2, prose(2, 30), source="gone"),
        make_document(3, None, None, None),
    ]
    null_id_docs = [make_document(None, "no id")]
    assert rollup.commit(
        make_changes_df(
            spark,
            initial_docs + initial_docs + null_id_docs,
            deleted=None,
            revision=None,
        ),
        0,
    )
    rollup.compact()

    updated_doc = make_document(1, prose(3, 50), "de")
    inserted_doc = make_document(4, "")
    second_batch_df = (
        make_changes_df(
            spark,
            [
                make_document(1, prose(4, 90)),
                make_document(2, "tied with its deletion"),
                inserted_doc,
            ],
        )
        .union(
            make_changes_df(
                spark, [make_document(2, None), make_document(77, None)], deleted=True
            )
        )
        .union(make_changes_df(spark, [updated_doc], revision=1))
    )
    assert rollup.commit(second_batch_df, 5) and not rollup.commit(second_batch_df, 5)
    assert collect_totals(rollup.totals()) == reference_totals(
        [updated_doc, initial_docs[2], inserted_doc, *null_id_docs]
    )

    assert rollup.commit(
        make_changes_df(
            spark, [make_document(1, None), make_document(2, None)], deleted=True
        ),
        6,
    )
    assert collect_totals(rollup.totals()) == reference_totals(
        [initial_docs[2], inserted_doc, *null_id_docs]
    )
    assert collect_totals(rollup.totals(as_of_batch=4)) == reference_totals(
        initial_docs + null_id_docs
    )
    assert {row.doc_id for row in rollup.document_counts().collect()} == {3, 4, None}
    with pytest.raises(ValueError, match="older"):
        rollup.commit(second_batch_df, 3)


def test_batch_retried_after_failed_commit_is_counted_exactly_once(
    spark, rollup, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("made-up failure")

    rows = [make_document(1, "some text")]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "write_text", raise_os_error)
        rollup.commit(make_changes_df(spark, rows), 0)
    assert collect_totals(rollup.totals()) == {}
    assert rollup.commit(make_changes_df(spark, rows), 0) and rollup.commit(
        make_changes_df(spark, []), 1
    )
    assert collect_totals(rollup.totals()) == reference_totals(rows)
