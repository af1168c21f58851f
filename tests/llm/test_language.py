"""Tests for language identification. The pages, hosts and three toy languages are synthetic."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from sirena.llm.language import (
    HINT_CONFIDENCE,
    PRIOR_PAGES,
    TextModel,
    identify_document_languages,
    identify_languages,
)
from tests.llm.corpus import random_text, with_colliding_columns
from tests.support import assert_rows_equal, get_data_dir

LETTERS = {"de": "aeiouschtäß", "en": "aeiouthwngy", "fr": "aeiouqxlréç"}


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def html(language=None, declared=None, words=60):
    text = random_text(words, "page", LETTERS[language]) if language else "2024"
    return f"""<html{f' lang="{declared}"' if declared else ""}><body><p>{text}</p></body></html>"""


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language.upper(), random_text(3000, n, alphabet))
        for language, alphabet in LETTERS.items()
        for n in range(2)
    ]
    return TextModel.fit(
        spark.createDataFrame(
            [*rows, (None, "unlabelled"), ("xx", None)], "lang string, text string"
        )
    )


def test_text_only_accuracy_on_held_out_documents(spark):
    labelled_df = spark.read.parquet(f"{get_data_dir('sf0.01')}/documents.parquet")
    held_out_df = labelled_df.filter("doc_id % 4 = 0")
    model = TextModel.fit(labelled_df.filter("doc_id % 4 != 0"))
    predictions_df = identify_document_languages(held_out_df.drop("lang"), model).join(
        held_out_df, "doc_id"
    )
    assert (
        predictions_df.agg(avg((col("language") == col("lang")).cast("int"))).first()[0]
        > 0.97
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    background_pages = [("http://www.shop.example.com/", "en")] * 30 + [
        ("https://fr.shop.example.com:8080/a", "fr")
    ] * 8
    background_pages += [("http://a.zeitung.co.uk/", "de")] * 8
    hidden_markup = f"<script>{random_text(500, 1, LETTERS['fr'])}</script><!-- {random_text(500, 2, LETTERS['fr'])}"
    cases = [
        ("http://fr.shop.example.com/", html("de", "fr") + hidden_markup, "de"),
        ("http://new.example.org/", html(declared="FR-ca"), "fr"),
        (
            "http://new.example.net/",
            '<meta content="de" http-equiv="Content-Language">',
            "de",
        ),
        ("HTTP://user@FR.shop.example.com./?x", html(), "fr"),
        ("http://b.zeitung.co.uk/", html(), "de"),
        ("http://unseen.example.fr/", html(), "fr"),
        ("http://unseen.example.info/", html(declared="zz"), "en"),
        (None, None, "en"),
        ("::not an address", "", "en"),
        ("", html("fr", words=100_000), "fr"),
    ]
    rows = [(None, url, html(language, language)) for url, language in background_pages]
    rows += [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    predictions = identify_languages(
        with_colliding_columns(pages(spark, rows)), model
    ).collect()
    expected = [(None, language) for _, language in background_pages] + [
        (n, case[2]) for n, case in enumerate(cases)
    ]
    assert_rows_equal([row[:2] for row in predictions], expected)
    assert all(
        sum(row.probabilities.values()) == pytest.approx(1) for row in predictions
    )


def test_posterior_is_product_of_text_declared_and_host_factors(spark, model):
    rows = [
        (1, "http://a.example.fr/", '<html lang="de">ae'),
        (2, "http://a.example.fr/", html("en", "de", 500)),
    ]
    posterior = (
        identify_languages(pages(spark, rows), model)
        .filter("page_id = 1")
        .first()
        .probabilities
    )

    def smooth(parent_prior):
        return {
            lang: ((lang == "en") + PRIOR_PAGES * prob) / (1 + PRIOR_PAGES)
            for lang, prob in parent_prior.items()
        }

    def apply_hint(hint):
        return {
            lang: HINT_CONFIDENCE * (lang == hint) + (1 - HINT_CONFIDENCE) * prob
            for lang, prob in crawl_prior.items()
        }

    crawl_prior = smooth(dict.fromkeys(LETTERS, 1 / 3))
    host_prior = smooth(smooth(smooth(apply_hint("fr"))))
    declared_prior = smooth(apply_hint("de"))
    log_likelihoods = dict(
        zip(model.languages, model.log_likelihoods(pa.array([" ae"]))[0])
    )
    unnormalized = {
        lang: math.exp(log_likelihoods[lang])
        * declared_prior[lang]
        / crawl_prior[lang]
        * host_prior[lang]
        for lang in LETTERS
    }
    assert posterior == pytest.approx(
        {
            lang: value / sum(unnormalized.values())
            for lang, value in unnormalized.items()
        }
    )


def test_ties_and_empty_tables(spark, model):
    blank_df = pages(spark, [(1, None, None)])
    assert identify_languages(blank_df, model).first()[:4] == (
        1,
        "de",
        pytest.approx(1 / 3),
        None,
    )
    assert identify_languages(pages(spark, []), model).collect() == []
    untrained_model = TextModel.fit(
        spark.createDataFrame([], "lang string, text string")
    )
    assert identify_languages(
        pages(spark, [(1, "a.fr", "text")]), untrained_model
    ).first()[:3] == (1, None, None)
