"""Test the precision and recall of Thai-English title linking, including titles with no true match."""

from __future__ import annotations

import re

import pytest

from pricetide.models import linking, queries
from pricetide.schemas import SHOPS
from pricetide.session import create_small_df
from tests.products import ENDINGS, regex_alternation, parse_product
from tests.support import get_dataset_path, rows, select


@pytest.mark.parametrize(
    ("scale", "least_precision", "least_recall"),
    [("sf0.01", 0.99, 0.85), ("sf0.1", 0.98, 0.95)],
)
def test_linking_meets_precision_and_recall_thresholds(
    spark, scale, least_precision, least_recall
):
    english_titles_sql = (
        rf"SELECT DISTINCT raw_name FROM feed WHERE shop = '{SHOPS[1]}'"
    )
    english_products = {
        parse_product(title or "")
        for (title,) in select(get_dataset_path(scale), english_titles_sql)
    }
    links_df = queries.thai_english_linking(spark, get_dataset_path(scale)).filter(
        f"ecommerce_name = '{SHOPS[0]}'"
    )
    labeled_pairs = [
        (
            parse_product(title),
            linked_name and (parse_product(linked_name) or "unreadable"),
        )
        for title, linked_name in rows(links_df.select("product_name", "linked_name"))
        if re.search(regex_alternation(ENDINGS), title[:40]) and parse_product(title)
    ]
    num_correct = sum(label == predicted for label, predicted in labeled_pairs)
    num_linkable = sum(label in english_products for label, _ in labeled_pairs)
    assert 50 < num_linkable < 0.9 * len(labeled_pairs)
    assert num_correct >= least_precision * sum(
        bool(predicted) for _, predicted in labeled_pairs
    )
    assert num_correct >= least_recall * num_linkable


def test_links_matching_title_in_dense_block_regardless_of_price(spark):
    # Synthetic titles. Each Thai title has two out-of-vocabulary names, so it is not similar to any other title.
    titles = [
        ("ginger", True, ["ginger"], ["ซากา", "โมลี"], 5.0),
        ("lime", True, ["lime"], ["โดรอ", "นูนี"], 5.0),
        ("Saka Moli Ginger", False, ["ginger", "saka", "moli", "tea"], [], 5.0),
        ("Doro Nuni Lime", False, ["lime", "doro", "nuni", "tea"], [], 6.0),
        *(
            (f"Other {scent}", False, [scent, "herbal", "soap"], [], 5.0)
            for scent in ("rose", "rice", "mint")
        ),
    ]
    records = [
        (name, name, "alfa", 1, is_thai, ["48 pcs", "alfa", *tokens], *rest)
        for name, is_thai, tokens, *rest in titles
    ]
    schema = """id string, product_name string, block string, count long, is_thai boolean,
                tokens array<string>, unknown array<string>, log_price double"""
    dictionary_df = create_small_df(spark, [], "term string, meaning array<string>")
    links_df = linking.find_links(
        create_small_df(spark, records, schema), dictionary_df
    )
    assert dict(rows(links_df.select("id", "linked_name"))) == {
        "ginger": "Saka Moli Ginger",
        "lime": "Doro Nuni Lime",
    }
