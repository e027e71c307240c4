"""Every query gives a defined result on empty tables and on rows full of nulls."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from marketlens.llm import (
    bpe,
    decontamination,
    fill_in_middle,
    html_text,
    importance,
    license_scan,
    ngram_join,
    quality,
    secret_scan,
    sharding,
    token_counts,
    warc,
)
from tests.llm.conftest import prose

PER_ROW = [
    ngram_join.near_duplicates,
    quality.quality_verdicts,
    secret_scan.document_secrets,
    html_text.page_texts,
    token_counts.document_token_counts,
    sharding.document_shards,
    license_scan.document_licenses,
    warc.archived_pages,
    bpe.bpe_round_trip,
    fill_in_middle.rearranged_documents,
    importance.documents_like_benchmark,
]
ALL = [*PER_ROW, decontamination.contaminated_documents, corpus_pipeline.run]

LONG = prose(1, 60_000)
DOCUMENTS = [(1, LONG), (2, None), (3, ""), (4, " \n\t "), (5, "one two"), (5, "one two"), (None, "three"), (None, None), (6, "\x00﻿😀 é")]
PAGES = [(1, "http://a.example/x", f"<p>{LONG}</p>"), (2, None, None), (3, "", ""), (4, "http://a.example/x", "<p>a"), (4, "http://a.example/x", "<p>a")]
PAGES += [(None, "no address", "<"), (None, None, None)]


@pytest.mark.parametrize("query", ALL, ids=lambda q: f"{q.__module__}.{q.__name__}")
def test_empty_tables_give_no_rows(spark, write_tables, query):
    assert query(spark, write_tables()).count() == 0


@pytest.mark.parametrize("query", PER_ROW, ids=lambda q: f"{q.__module__}.{q.__name__}")
def test_every_row_has_a_result(spark, write_tables, query):
    folder = write_tables(documents=DOCUMENTS, pages=PAGES, benchmark=[(None, None), (1, "")], labels=[(1, None, None), (None, 1, 0)])
    rows = query(spark, folder).collect()
    given = PAGES if "page_id" in rows[0] else DOCUMENTS
    assert Counter(row[0] for row in rows) == Counter(row[0] for row in given)
