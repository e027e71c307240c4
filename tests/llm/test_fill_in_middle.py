"""Cuts of texts against a regular expression, and exact restoration."""

from __future__ import annotations

import hashlib
import random
import re

from marketlens.llm.fill_in_middle import cut, place_after, rearranged_documents, unit_ends, with_middle_last
from tests.llm.conftest import prose

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)
ODD = ["", "a", "Zz", "@[`{", "é", "😀", "aé", "éa", "a😀b", "\x00a\x00", "ab" * 40, "ñ" * 9, "Straße, 12 km\r\n", "１２ab中文", "z" * 8, "z" * 8 + "é"]


def test_every_cut_lies_where_a_unit_ends():
    pick = random.Random(4)
    mixed = ["".join(pick.choices("aZ z\n9é中😀[{@`", k=pick.randint(1, 40))) for _ in range(400)]
    for text in ODD + mixed:
        units, data = UNIT.findall(text), text.encode()
        ends = unit_ends(data)
        counts = ends.view("u1").astype(bool).reshape(-1, 8).sum(1).cumsum()
        places = [place_after(k, ends, counts) for k in range(len(units) + 1)]
        assert places == [len("".join(units[:k]).encode()) for k in range(len(units) + 1)]
        assert cut(data, 0, len(units)) == (len(units), 0, len(data))


def expected(doc_id: int, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_texts_are_rearranged_as_drawn_and_can_be_restored(spark, write_tables):
    texts = ODD + ["a <P> b", "<M>", "<P", "S>", "<S" * 30, prose(3, 50_000)] + [prose(k, 30) for k in range(150)]
    folder = write_tables(documents=[*enumerate(texts), (900, None), (901, "twice"), (901, "twice")])
    rows = rearranged_documents(spark, folder).collect()
    assert len(rows) == len(texts) + 3
    texts = dict(enumerate(texts)) | {900: "", 901: "twice"}
    for row in rows:
        *values, output = expected(row.doc_id, texts[row.doc_id])
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == values
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


def test_shares_of_forms_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "some text", "kept", 5)], "doc_id long, text string, form string, fim int")
    row = with_middle_last(docs, plain_percent=0, spm_percent=100).first()
    assert (row.form, row.fim.form) == ("kept", "spm")
    assert with_middle_last(docs, plain_percent=100).first().fim.output == "some text"
