"""Tests for language identification: held-out accuracy and each signal in isolation. All sites are fictional."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents
from tests.support import bag, sample_data_dir, create_df
from touchline.llm.language import (
    extract_document_evidence,
    identify_languages,
    filter_by_language,
    extract_page_evidence,
    train_language_model,
)
from touchline.llm.queries import corpus_languages
from touchline.sources.dataset import read_table

EVIDENCE_SCHEMA = "key string, text string, url string, declared string"
# Two synthetic languages that share one word.
GERMAN = "zug wurz kurz " * 5
FRENCH = "beau eaux peau " * 5
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (GERMAN + EITHER, "de-AT"),
        (FRENCH + EITHER, "FR"),
        (FRENCH, None),
        (None, "it"),
        (GERMAN, "?"),
    ]
    return train_language_model(
        create_df(spark, training_rows, "text string, lang string")
    )


def test_accuracy_on_held_out_documents(spark):
    docs = read_table(spark, sample_data_dir("sf0.01"), "documents")
    held_out_df = docs.filter(F.col("doc_id") % 2 == 1)
    predictions_df = identify_languages(
        extract_document_evidence(held_out_df),
        train_language_model(docs.exceptAll(held_out_df)),
    )
    joined_df = predictions_df.join(held_out_df, F.col("key.doc_id") == F.col("doc_id"))
    assert (
        joined_df.filter(F.col("language") == F.col("lang")).count()
        >= 0.98 * held_out_df.count()
    )


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    text_by_host = {
        "a.one.test": GERMAN,
        "b.two.test": FRENCH,
        "de.mixed.test": GERMAN,
        "fr.mixed.test": FRENCH,
    }
    rows = [
        (None, text, f"https://{host}/{page}", None)
        for host, text in text_by_host.items()
        for page in range(30)
    ]
    cases = {
        "declared": (EITHER, None, "fr-CA", "fr"),
        "declared otherwise": (EITHER, None, "DE", "de"),
        "suffix": (EITHER, "http://example.fr/x", None, "fr"),
        "other suffix": (EITHER, "EXAMPLE.AT:80", "tlh", "de"),
        "host": (EITHER, "https://user@fr.mixed.test/?q=a.de", None, "fr"),
        "sibling host": (EITHER, "https://de.mixed.test/", None, "de"),
        "new host of a domain": (EITHER, "https://new.two.test/", None, "fr"),
        "new host of another": (EITHER, "https://new.one.test/", None, "de"),
        "clear text": (GERMAN, "https://b.two.test/", "fr", "de"),
        "unknown script": (
            "это совсем другой язык " * 3,
            "https://a.one.test/",
            "de",
            "und",
        ),
    }
    rows += [(name, *case[:3]) for name, case in cases.items()]
    predictions = {
        row.key: row
        for row in identify_languages(
            create_df(spark, rows, EVIDENCE_SCHEMA), model
        ).collect()
    }
    assert {name: predictions[name].language for name in cases} == {
        name: case[3] for name, case in cases.items()
    }
    assert all(0.75 < predictions[name].confidence <= 1 for name in cases)


def test_downweights_declared_language_used_as_default(spark, model):
    rows = [(None, text, None, "de") for text in (GERMAN, FRENCH) * 200] + [
        ("probe", EITHER, None, "de")
    ]
    prediction = (
        identify_languages(create_df(spark, rows, EVIDENCE_SCHEMA), model)
        .filter("key = 'probe'")
        .first()
    )
    assert prediction.confidence < 0.6


def test_row_is_excluded_from_its_own_host_prior(spark, model):
    rows = [
        ("with host", EITHER, "https://only.test/", "fr"),
        ("without", EITHER, None, "fr"),
    ]
    first, second = identify_languages(
        create_df(spark, rows, EVIDENCE_SCHEMA), model
    ).collect()
    assert first.confidence == pytest.approx(second.confidence)


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = [
        (
            1,
            "u",
            "<HTML xml:LANG='pt-BR'><script>a='</p>'</script><nav>menu</nav><!-- x --><p>seen&nbsp;1 < 2</p>",
        ),
        (
            2,
            None,
            '<meta content="fr_FR" property="og:locale"><p lang="de">seen<style>never closed',
        ),
        (3, None, None),
    ]
    evidence_rows = extract_page_evidence(
        create_df(spark, pages, "page_id bigint, url string, html string")
    ).collect()
    expected = [(1, ["seen", "1", "<", "2"], "pt"), (2, ["seen"], "fr"), (3, [], None)]
    assert [
        (row.key, row.text.split(), row.declared) for row in evidence_rows
    ] == expected


def test_filter_keeps_only_confident_matches_for_target_languages(spark, model):
    confident_rows = [(1, GERMAN), (1, GERMAN), (None, FRENCH), (2, FRENCH * 5_000)]
    undetermined_rows = [
        (3, None),
        (4, ""),
        (5, "12 + 34"),
        (None, EITHER),
        (6, "日本語のテキストです"),
    ]
    docs = documents(spark, confident_rows + undetermined_rows)
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and bag(
        filtered_df["doc_id", "text"]
    ) == bag(confident_rows)
    assert bag(filter_by_language(docs, model, ["de"])["doc_id", "text"]) == bag(
        confident_rows[:2]
    )


def test_distinguishes_100_languages(spark):
    tags = list(map("".join, product("abcdefghij", repeat=2)))
    rows = [(doc_id, f"x{tag}y " * 9, tag) for doc_id, tag in enumerate(tags * 10)]
    docs = create_df(spark, rows, "doc_id bigint, text string, lang string")
    assert bag(
        filter_by_language(docs, train_language_model(docs), tags[:3]).select("lang")
    ) == bag(zip(tags[:3] * 10))


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(create_df(spark, [], EVIDENCE_SCHEMA), model).isEmpty()
    empty_model = train_language_model(create_df(spark, [], "text string, lang string"))
    evidence_df = create_df(
        spark, [("a", GERMAN, None, "de"), (None, None, None, None)], EVIDENCE_SCHEMA
    )
    assert bag(identify_languages(evidence_df, empty_model)["key", "language"]) == bag(
        [("a", "und"), (None, "und")]
    )


def test_report_covers_pages_and_documents(spark):
    sf_dir = sample_data_dir("sf0.001")
    report_rows = corpus_languages(spark, sf_dir).collect()
    page_rows = [row for row in report_rows if row.page_id is not None]
    assert len(page_rows) == read_table(spark, sf_dir, "pages").count()
    assert (
        len(report_rows) - len(page_rows)
        == read_table(spark, sf_dir, "documents").count()
    )
    assert sum(row.language == row.declared for row in page_rows) >= 0.9 * len(
        page_rows
    )
