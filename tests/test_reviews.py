"""Hand-computed drivers of review scores and words of one-star comments.  All comments are made up."""

from __future__ import annotations

import pytest

from marketlens.operators import reviews as ops
from tests.builders import D, T, customer, item, make_model, order, payment, product, review


def drivers(model):
    return {r.driver: (r.groups, r.explained, r["rank"]) for r in ops.review_score_drivers(model.item_facts, model.products_clean, model.payments_by_order).collect()}


def model_of(spark, scores: list[int], sellers: str, late: str = "", **tables):
    """One delivered line per score; a letter each names the seller."""
    numbers = range(len(scores))
    return make_model(
        spark,
        market_orders=[order(f"o{n}", T(2017, 3, 1), delivered=T(2017, 3, 20 if str(n) in late else 2)) for n in numbers],
        customers=[customer(f"c-o{n}", f"p{n}") for n in numbers],
        order_items=[item(f"o{n}", 1, f"{n + 1}.00", sellers[n]) for n in numbers],
        order_reviews=[review(f"r{n}", f"o{n}", score, T(2017, 4, 1)) for n, score in enumerate(scores)],
        **tables,
    )


def test_share_explained_by_each_driver(spark):
    model = model_of(spark, [5, 5, 1, 1], "aabb", late="23", products=[product("p1")], order_payments=[payment("o0", 1, "boleto", "1.00")])
    found = drivers(model)
    assert found["seller"] == (2, 1.0, 2) and found["on_time"] == (2, 1.0, 1)
    # One category only: nothing is explained.  Installments: one order paid, three without a payment.
    assert found["category"] == (1, 0.0, 3)
    within = 5**2 + 1 + 1 - 7**2 / 3
    assert found["installments"] == (2, pytest.approx(1 - (within / 2) / (16 / 3)), 4)
    # As many groups as lines.
    assert found["price"] == (4, None, 5)


def test_equal_scores_and_no_lines_explain_nothing(spark):
    assert {explained for _, explained, _ in drivers(model_of(spark, [4, 4, 4], "aab")).values()} == {None}
    assert drivers(model_of(spark, [], "")) == {name: (0, None, n) for n, name in enumerate(["category", "installments", "on_time", "price", "seller"], 1)}


def comment(order_id: str, score: int, text: str | None, review_id: str = "r") -> dict:
    return review(review_id, order_id, score, T(2017, 4, 1)) | {"review_comment_message": text}


def test_words_keep_accents_and_marks_and_count_once_a_review(spark):
    model = make_model(
        spark,
        market_orders=[order("o1", T(2017, 3, 1), delivered=T(2017, 3, 2)), order("o2", T(2017, 3, 1)), order("old", T(2016, 3, 1))],
        customers=[customer("c-o1", "ann"), customer("c-o2", "bob"), customer("c-old", "kim")],
        order_reviews=[
            comment("o1", 1, "NÃO não nao; não 3x ruim_ruim"),
            comment("o1", 1, "NÃO não nao; não 3x ruim_ruim"),
            comment("o2", 1, "ruim!", "r2"),
            comment("o2", 4, "não é bom"),
            comment("o2", 9, "ruim"),
            comment("o2", 1, None),
            comment("old", 1, "ruim"),
        ],
    )
    found = {r.word: tuple(r)[1:] for r in ops.one_star_words(model.tables.order_reviews, model.orders_clean).collect()}
    half, none, all_ = D("50.00"), D("0.00"), D("100.00")
    assert found == {
        "não": (1, 1, half, all_, none),
        "nao": (1, 0, half, none, none),
        "não": (1, 0, half, none, none),
        "x": (1, 0, half, none, none),
        "ruim": (2, 0, all_, none, half),
    }
