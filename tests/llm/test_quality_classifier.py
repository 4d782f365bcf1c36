from __future__ import annotations

import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pricetide.llm import queries
from pricetide.llm.quality_classifier import (
    estimate_variance_components,
    score_quality,
    with_site_priors,
    url_host,
    url_section,
)
from pricetide.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    random_sentence,
    split_words,
)
from tests.support import assert_rows, get_dataset_path, rows

LABELS_SCHEMA = "doc_id long, quality int"
SITE_SCHEMA = "doc_id long, host long, path long, value double"


def sum_by_path(df):
    aggregations = [
        count("value").alias("n"),
        F.sum("value").alias("total"),
        F.sum(F.pow("value", 2)).alias("squares"),
    ]
    return df.groupBy("host", "path").agg(*aggregations)


def simulate_sites(num_hosts: int, seed: int) -> list[tuple]:
    """Generate rows with variances of 0.04 between hosts, 0.01 between paths and 0.09 within paths."""
    rng, records = random.Random(seed), []
    for host in range(num_hosts):
        host_mean = rng.gauss(0.5, 0.2)
        for path in range(rng.randint(1, 4)):
            path_mean = rng.gauss(host_mean, 0.1)
            for _ in range(rng.randint(1, 12)):
                records.append(
                    (len(records), host, 10 * host + path, rng.gauss(path_mean, 0.3))
                )
    return records


def test_predicts_held_out_labels(spark):
    data_dir = get_dataset_path("sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    docs = queries.read_documents(spark, data_dir)
    scores = collect_by_doc_id(
        score_quality(docs, labels.filter("doc_id % 3 > 0"), "source", "lang")
    )
    held_out = rows(labels.filter("doc_id % 3 = 0").select("doc_id", "quality"))
    for quality, min_recall in ((0, 0.85), (1, 0.97)):
        assert (
            mean(
                scores[doc_id]["kept"] == quality
                for doc_id, label in held_out
                if label == quality
            )
            >= min_recall
        )


def test_recovers_variance_components(spark):
    components = estimate_variance_components(
        sum_by_path(create_small_df(spark, simulate_sites(1500, seed=0), SITE_SCHEMA))
    )
    actual = [
        components.mean,
        components.between_hosts,
        components.between_paths,
        components.within_paths,
    ]
    assert actual == pytest.approx([0.5, 0.04, 0.01, 0.09], rel=0.15)


def test_priors_match_leave_one_out_gaussian_posterior(spark):
    records = simulate_sites(12, seed=2)
    df = create_small_df(spark, records, SITE_SCHEMA)
    components = estimate_variance_components(sum_by_path(df))
    priors = collect_by_doc_id(with_site_priors(df))
    assert components.between_hosts > 0 and components.between_paths > 0

    _, hosts, paths, values = map(np.array, zip(*records, strict=True))
    host_cov = components.between_hosts * (hosts[:, None] == hosts)
    path_cov = host_cov + components.between_paths * (paths[:, None] == paths)
    for i in range(0, len(records), 7):
        others = np.arange(len(records)) != i
        covariance = path_cov[others][:, others] + components.within_paths * np.eye(
            len(records) - 1
        )
        weights = np.linalg.solve(covariance, values[others] - components.mean)
        assert priors[i]["host_prior"] == pytest.approx(
            components.mean + host_cov[i, others] @ weights
        )
        assert priors[i]["path_prior"] == pytest.approx(
            components.mean + path_cov[i, others] @ weights
        )


def test_scores_follow_site_prior_and_sparse_sites_shrink_to_corpus_mean(spark):
    sites = {
        "good.example/a": [1] * 30,
        "spam.example/a": [0] * 30,
        "tiny.example/a": [0],
        "new.example/a": [],
    }
    sites |= {"mixed.example/news": [1] * 14 + [0], "mixed.example/ads": [0] * 14 + [1]}
    pages = [
        (f"https://www.{site}/page", label)
        for site, labels in sites.items()
        for label in [*labels, None]
    ]
    docs = make_corpus(
        spark,
        [random_sentence(random.Random(0), 30)] * len(pages),
        source=[url for url, _ in pages],
    )
    labels = create_small_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(pages)],
        LABELS_SCHEMA,
    )
    scores = collect_by_doc_id(
        score_quality(docs, labels, url_host("source"), url_section("source"))
    )
    good, spam, tiny, new, news, ads = (
        scores[doc_id]["score"]
        for doc_id, (_, label) in enumerate(pages)
        if label is None
    )
    assert (
        spam < tiny < new < good
        and ads < 0.2 < 0.8 < news
        and new == pytest.approx(0.5, abs=0.05)
    )


def test_extracts_url_host_and_section(spark):
    urls = make_corpus(
        spark,
        [
            "https://M.Shop.example/en/a/b?x=/y/",
            "http://shop.example/page",
            "not a url",
            None,
        ],
    )
    expected = [
        ("shop.example", "en"),
        ("shop.example", ""),
        (None, None),
        (None, None),
    ]
    assert_rows(urls.select(url_host("text"), url_section("text")), expected)


@pytest.mark.parametrize(
    "labels", [[], [(3, 1), (3, 1), (4, None), (None, 0), (0, 0), (99, 0)]]
)
def test_edge_case_rows_with_no_labels_or_single_class(spark, labels):
    texts = [*EDGE_CASE_TEXTS, "word " * 50_000, "twice", "twice", "no id"]
    docs = make_corpus(spark, texts, doc_id=[*range(len(texts) - 3), 50, 50, None])
    scores = score_quality(
        docs, create_small_df(spark, labels, LABELS_SCHEMA), "source", "lang"
    ).collect()
    assert len(scores) == len(texts) and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if not row.kept} == {
        i for i, text in enumerate(texts) if not split_words(text)
    }


def test_empty_corpus(spark):
    assert (
        score_quality(
            make_corpus(spark, []),
            create_small_df(spark, [(1, 1)], LABELS_SCHEMA),
            "source",
            "lang",
        ).collect()
        == []
    )
