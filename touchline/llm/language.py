"""Language identification that combines evidence from the text, HTML markup, URL and host.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood is naive Bayes over byte trigrams. The reliability of declared languages and the prior are both
estimated from the corpus. The prior uses hierarchical smoothing: each host's language distribution is smoothed
towards its domain's, the domain's towards its top-level domain's (TLD), and the TLD's towards a mix of the corpus
distribution and the country's main language. The text likelihood dominates for long texts, while short texts
depend mostly on the declared language and the prior.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import segment_sums
from touchline.llm.documents import document_key, drop_documents, normalise_text
from touchline.llm.tasks import Columns, map_partitions, map_texts, iter_text_chunks
from touchline.llm.words import to_utf8_buffer
from touchline.operators.keys import lookup
from touchline.sources.workspace import materialize, scratch_tables

# Language code for text that has no letters, or that fits random bytes better than any known language.
UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs, grouped by the majority language of their sites.
SUFFIX_LANGUAGES = {
    "de": ("de", "at", "li"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe", "uy"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_NON_LETTERS_TO_SPACES = bytes(
    value if value >= 0x80 or chr(value).isalpha() else 0x20 for value in range(256)
)
# Fraction of each language's trigrams assumed to be noise.
_NOISE = 0.05
# Prior probability that a declared language is correct, and prior weight given to a country-code TLD's language.
_DECLARED_TRUST, _SUFFIX_TRUST = 0.9, 0.7

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:co|com|org|net|ac|gov|edu)\.[a-z]{2}|[^.]+))$"
_SUFFIX = r"\.([a-z][^.]*)$"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_NON_CONTENT_HTML = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^<>]*>|&#?\w+;"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against random bytes for each language and hashed trigram."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's trigram offsets and the hash bucket of the trigram centred on each letter byte."""
    data, bounds = to_utf8_buffer(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
    )
    letters = data.translate(_NON_LETTERS_TO_SPACES) + b" "
    starts = np.flatnonzero(np.frombuffer(letters, np.uint8)[1:] != 0x20)
    trigrams = (
        np.ndarray(max(len(letters) - 3, 0), "<u4", letters, strides=1)[starts]
        & 0xFFFFFF
    )
    return starts.searchsorted(bounds), (
        trigrams * 0x9E3779B1 >> 32 - _BUCKET_BITS
    ).astype(np.intp)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(partial(np.zeros, _BUCKETS, np.int64))
    for docs in iter_text_chunks(batches):
        for language in docs["lang"].unique():
            buckets = _extract_trigrams(
                docs["text"].filter(pc.equal(docs["lang"], language))
            )[1]
            counts[language.as_py()] += np.bincount(buckets, minlength=_BUCKETS)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield [pa.repeat(language, len(buckets)), buckets, bucket_counts[buckets]]


def _extract_or_null(pattern: str, column: Column) -> Column:
    return F.nullif(F.regexp_extract(column, pattern, 1), F.lit(""))


def _extract_primary_subtag(tag: Column) -> Column:
    """Extract the two- or three-letter primary subtag of a language tag such as ``pt-BR``, or null if it has none."""
    return _extract_or_null(r"^\s*([a-z]{2,3})(?![a-z0-9])", F.lower(tag))


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a trigram model on the ``text`` and ``lang`` columns, skipping rows with no language tag or no letters.

    The model takes 256 KiB per language regardless of corpus size. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    texts = labelled_df.select(
        _extract_primary_subtag(F.col("lang")).alias("lang"),
        normalise_text().alias("text"),
    )
    valid_texts = texts.filter(F.col("lang") != UNDETERMINED)
    counts = map_partitions(
        valid_texts, _count_trigrams, "lang string, bucket int, n long"
    )
    totals = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    histograms = totals.groupBy("lang").agg(
        F.collect_list(F.struct("bucket", "n")).alias("counts")
    )
    histograms = histograms.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if len(histograms) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    probs = np.zeros((len(histograms), _BUCKETS), np.float32)
    for row, histogram in zip(probs, histograms["counts"]):
        buckets, bucket_counts = (
            column.to_numpy() for column in histogram.values.flatten()
        )
        row[buckets] = bucket_counts / bucket_counts.sum()
    return LanguageModel(
        tuple(histograms["lang"].to_pylist()),
        np.log((1 - _NOISE) * _BUCKETS * probs + _NOISE),
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract the visible text, URL and declared language from web pages (``page_id``, ``url``, ``html``)."""
    html = normalise_text("html")
    declared = F.coalesce(
        *(_extract_or_null(pattern, html) for pattern in _LANGUAGE_DECLARATION_PATTERNS)
    )
    text = F.regexp_replace(html, _NON_CONTENT_HTML, " ")
    return pages.select(
        F.col("page_id").alias("key"),
        text.alias("text"),
        "url",
        declared.alias("declared"),
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Extract the text from plain documents, using the ``source`` column as the URL if it exists."""
    null_string = F.lit(None).cast("string")
    url = F.col("source").cast("string") if "source" in docs.columns else null_string
    return docs.select(
        document_key(docs).alias("key"),
        "text",
        url.alias("url"),
        null_string.alias("declared"),
    )


def _score_texts(rows: pa.RecordBatch, model: LanguageModel) -> Columns:
    """Compute normalised likelihoods for each text, with random bytes as the last class.

    Scores are divided by three because each byte appears in three trigrams.
    """
    offsets, buckets = _extract_trigrams(rows["text"])
    scores = np.zeros((len(rows), len(model.languages) + 1))
    for language_idx, weights in enumerate(model.weights):
        scores[:, language_idx] = (
            segment_sums(weights[buckets], offsets, np.float64) / 3
        )
    likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
    likelihoods /= likelihoods.sum(axis=1, keepdims=True)
    probs = pa.FixedSizeListArray.from_arrays(likelihoods.ravel(), likelihoods.shape[1])
    return [rows["key"], rows["host"], rows["declared"], np.diff(offsets) > 0, probs]


def _update_posterior(rows: DataFrame, likelihood: Column) -> DataFrame:
    """Apply Bayes' rule: multiply ``belief`` element-wise by ``likelihood`` and renormalise."""
    unnormalised = rows.withColumn(
        "belief", F.zip_with("belief", likelihood, lambda x, y: x * y)
    )
    with_mass = unnormalised.withColumn(
        "mass", F.aggregate("belief", F.lit(0.0), lambda acc, x: acc + x)
    )
    return with_mass.withColumn(
        "belief", F.transform("belief", lambda x: x / F.col("mass"))
    ).drop("mass")


def _aggregate_language_counts(
    rows: DataFrame, keys: Sequence[str], num_classes: int
) -> DataFrame:
    """Return each group's expected row count per language and total row count, ignoring rows with no letters."""
    counts = F.array(
        *(F.coalesce(F.sum(F.col("belief")[i]), F.lit(0.0)) for i in range(num_classes))
    )
    return (
        rows.filter("has_letters")
        .groupBy(*keys)
        .agg(counts.alias("counts"), F.count("*").alias("voters"))
    )


def _lookup_vector(
    column: str, mapping: dict[str, np.ndarray], default: np.ndarray
) -> Column:
    """Look up the vector for the column's value in a small mapping, falling back to ``default``."""
    vectors = F.from_json(
        F.lit(json.dumps(np.array([default, *mapping.values()]).tolist())),
        "array<array<double>>",
    )
    position = F.array_position(
        F.lit(list(mapping)).cast("array<string>"), F.col(column)
    )
    return F.get(vectors, F.coalesce(position, F.lit(0)).cast("int"))


def _declaration_likelihood(
    rows: DataFrame, classes: Sequence[str], prior_strength: float
) -> Column:
    """Estimate P(declared | language) from the confusion matrix of declared and text-based languages."""
    languages = list(classes[:-1])
    confusion = prior_strength * (
        _DECLARED_TRUST * np.eye(len(languages), len(classes))
        + (1 - _DECLARED_TRUST) / len(classes)
    )
    for declared, counts, _ in _aggregate_language_counts(
        rows.filter(F.col("declared").isin(languages)), ["declared"], len(classes)
    ).collect():
        confusion[languages.index(declared)] += counts
    return _lookup_vector(
        "declared",
        dict(zip(languages, confusion / confusion.sum(axis=0))),
        np.ones(len(classes)),
    )


def _with_host_prior(
    rows: DataFrame, classes: Sequence[str], prior_strength: float
) -> DataFrame:
    """Add each row's smoothed host ``prior``, using leave-one-out counts at the TLD, domain and host levels."""
    corpus_prior = np.add(
        _aggregate_language_counts(rows, [], len(classes)).first()["counts"], 1
    )
    corpus_prior /= corpus_prior.sum()
    suffix_priors = {
        suffix: (1 - _SUFFIX_TRUST) * corpus_prior
        + _SUFFIX_TRUST * np.equal(classes, language)
        for language in classes
        for suffix in SUFFIX_LANGUAGES.get(language, ())
    }
    row_weight = F.col("has_letters").cast("int")
    other_counts = F.zip_with(
        "counts",
        "belief",
        lambda count, prob: F.greatest(count - row_weight * prob, F.lit(0.0)),
    )
    total_weight = F.col("voters") - row_weight + prior_strength
    smoothed = F.zip_with(
        other_counts,
        "prior",
        lambda count, prior: (count + prior_strength * prior) / total_weight,
    )
    result = rows.withColumn(
        "prior", _lookup_vector("suffix", suffix_priors, corpus_prior)
    )
    for level in ("suffix", "domain", "host"):
        result = lookup(
            result, _aggregate_language_counts(rows, [level], len(classes)), [level]
        )
        result = result.withColumn("prior", F.coalesce(smoothed, "prior")).drop(
            "counts", "voters"
        )
    return result


def _most_likely_language(classes: Sequence[str]) -> Column:
    top_language = F.element_at(
        F.lit(classes), F.array_position("belief", F.array_max("belief")).cast("int")
    )
    return F.when(F.col("has_letters"), top_language).otherwise(UNDETERMINED)


def _compute_text_probabilities(evidence: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each text with its language probabilities (``belief``) and each URL with its host, domain and TLD."""
    host = _extract_or_null(_HOST, F.lower(normalise_text("url")))
    declared = _extract_primary_subtag(F.col("declared"))
    texts = evidence.select(
        "key",
        normalise_text().alias("text"),
        host.alias("host"),
        declared.alias("declared"),
    )
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, host string, declared string, has_letters boolean, belief array<double>"
    host_parts = {
        "domain": _extract_or_null(_DOMAIN, F.col("host")),
        "suffix": _extract_or_null(_SUFFIX, F.col("host")),
    }
    return map_texts(texts, partial(_score_texts, model=model), schema).withColumns(
        host_parts
    )


def identify_languages(
    evidence: DataFrame, model: LanguageModel, prior_strength: float = 10.0
) -> DataFrame:
    """Predict the most probable language for each row of ``key``, ``text``, ``url`` and ``declared``.

    Returns ``key``, ``language``, its posterior ``confidence``, ``text_language`` (predicted from the text alone),
    ``declared`` and ``host``. ``prior_strength`` is the pseudo-count, in rows, that each level of the hierarchical
    prior gives to its parent level.

    Texts are not truncated. A null text or one with no letters is ``und`` with confidence 0. Null URLs and null or
    unknown declared languages add no evidence. Ties are broken by language name. Every row is classified, including
    duplicates and rows with a null key. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    classes = [*model.languages, UNDETERMINED]
    language = _most_likely_language(classes).alias("language")
    confidence = (
        F.when(F.col("has_letters"), F.array_max("belief"))
        .otherwise(0.0)
        .alias("confidence")
    )
    with scratch_tables(evidence.sparkSession) as checkpoint:
        rows = checkpoint(
            _compute_text_probabilities(evidence, model).withColumn(
                "text_language", language
            )
        )
        rows = checkpoint(
            _update_posterior(
                rows, _declaration_likelihood(rows, classes, prior_strength)
            )
        )
        rows = _update_posterior(
            _with_host_prior(rows, classes, prior_strength), F.col("prior")
        )
        # Materialize so that predicate pushdown of a downstream filter cannot duplicate these nested array expressions.
        return materialize(
            rows.select(
                "key", language, confidence, "text_language", "declared", "host"
            )
        )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Keep documents identified as one of ``languages`` with at least ``min_confidence``.

    ``languages`` defaults to all languages in the model. Texts that are null, empty or have no letters are dropped,
    as are ties unless they meet ``min_confidence``. The remaining rows are unchanged and are not deduplicated.
    """
    predictions = identify_languages(extract_document_evidence(docs), model)
    is_target_language = F.col("language").isin(
        list(model.languages if languages is None else languages)
    )
    return drop_documents(
        docs,
        predictions.filter(
            ~is_target_language | (F.col("confidence") < min_confidence)
        ),
    )
