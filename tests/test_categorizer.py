"""Tests for the learned categorizer on held-out descriptions. Merchants and classifier replies are synthetic."""

import zlib

import pytest

from tests import odd_tables
from tests.helpers import collect_by_key, make_df, write_tables
from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.models.categorizer import fit_categorizer, load_categorizer
from thinfile.operators.categorization import aggregate_category_votes
from thinfile.plans import categorizer
from thinfile.schemas import CLASSIFIER_LOG_SCHEMA
from thinfile.sources.store import Store

CATEGORY_BY_MERCHANT_TYPE = {
    "tiffin centre": "food",
    "auto stand": "ride_hailing",
    "water board": "utility",
    "and sons": "misc_debit",
}


def make_call_log(calls):
    return [
        {"call_id": call_id, "description": text, "reply": reply}
        for call_id, (text, reply) in enumerate(calls)
    ]


def test_learns_unbranded_narrations_that_keywords_miss(spark, tmp_path):
    owners = [
        prefix + suffix
        for prefix in ("Ka", "Mo", "Ri", "Su", "Te")
        for suffix in ("van", "lal", "deep", "nath", "ya")
    ]
    calls = [
        (f"{owner} {merchant_type}", reply)
        for owner in owners
        for merchant_type in CATEGORY_BY_MERCHANT_TYPE
        for reply in [CATEGORY_BY_MERCHANT_TYPE[merchant_type]] * 5
    ]
    calls += [(text, "tax") for text, _ in calls[::7]]
    source = write_tables(
        tmp_path,
        classifier_log=make_call_log(calls),
        merchant_categories=odd_tables.TAXONOMY,
    )
    report = collect_by_key(
        categorizer.compare_categorizers(spark, source), "logged_category"
    )
    assert report["all"].texts > 10 and report["all"].learned_recall == 1
    assert (
        report["all"].keyword_recall
        == report["misc_debit"].texts / report["all"].texts
        < 0.5
    )


def test_held_out_predictions_match_logged_categories(spark, large, tmp_path):
    predictions_pdf = categorizer.train_statement_categorizer(
        spark, large, tmp_path
    ).toPandas()
    predictions_pdf["text"] = predictions_pdf.description.str.encode("utf-8").map(
        bytes.lower
    )
    assert (
        (predictions_pdf.text.map(zlib.crc32) % 5 == 0)
        == (predictions_pdf.split == "test")
    ).all()
    assert (predictions_pdf.groupby("text").category.nunique() == 1).all()
    confirmed_pdf = predictions_pdf[
        (predictions_pdf.split == "test") & (predictions_pdf.votes >= 5)
    ].drop_duplicates("text")
    for _, group in confirmed_pdf.groupby(
        confirmed_pdf.logged_category == "misc_debit"
    ):
        assert (
            len(group) >= 10 and (group.category == group.logged_category).mean() >= 0.8
        )
    assert "all" in collect_by_key(
        Store(spark, tmp_path / "categorizer").read("agreement"), "logged_category"
    )
    assert Store(spark, tmp_path).read("categorized_transactions").count() == len(
        predictions_pdf
    )


def test_handles_single_category_log_and_rejects_unusable_input(spark, tmp_path):
    model = fit_categorizer(
        aggregate_category_votes(
            make_df(spark, CLASSIFIER_LOG_SCHEMA, make_call_log([("Tea", "food")]))
        )
    )
    model.save(Store(spark, tmp_path))
    descriptions_df = spark.createDataFrame(
        [("cab",), ("🙂" * 5_000,), ("",), (None,)], "description string"
    )
    predictions = collect_by_key(
        load_categorizer(spark, tmp_path).categorize(descriptions_df), "description"
    )
    assert [
        predictions[row.description].category for row in descriptions_df.collect()
    ] == ["food", "food", "misc_debit", "misc_debit"]
    with pytest.raises(InvalidInputError, match="no accepted reply"):
        fit_categorizer(
            aggregate_category_votes(
                make_df(
                    spark,
                    CLASSIFIER_LOG_SCHEMA,
                    make_call_log([("Tea", "no idea"), ("", "food")]),
                )
            )
        )
    with pytest.raises(MissingInputError):
        load_categorizer(spark, tmp_path / "absent")
