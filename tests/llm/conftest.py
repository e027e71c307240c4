"""Small tables with nulls, repeated rows, empty and long texts, and columns whose names clash with results."""

from __future__ import annotations

import random

import pytest

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, shard int, root string, n long, kept string",
    "pages": "page_id long, url string, html string, text string, digest string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def prose(seed: int, words: int) -> str:
    """Made-up sentences that are the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghilmnoprstu", k=pick.randint(2, 8))) for _ in range(words))


@pytest.fixture
def write_tables(spark, tmp_path):
    """Write the four tables, empty where no rows are given, and return their folder."""

    def write(**rows) -> str:
        for name, schema in SCHEMAS.items():
            width = schema.count(",") + 1
            padded = [(*row, *[None] * (width - len(row))) for row in rows.get(name, [])]
            spark.createDataFrame(padded, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
