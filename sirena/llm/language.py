"""Language identification for web pages by Bayesian fusion of text, markup and URL evidence.

    posterior  ~  P(text | language)  x  P(declared | language)  x  P(language | host)

The text likelihood comes from a naive Bayes model over byte trigrams. The other two factors are estimated from the
crawl itself, by summing text-only posteriors by declared language, top-level domain (suffix), domain and host.
The sums are smoothed hierarchically (host towards domain, domain towards suffix, suffix towards the whole crawl)
using leave-one-out estimates. The text likelihood therefore dominates for long texts, and the priors for short ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    btrim,
    coalesce,
    col,
    count,
    exp,
    expr,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    try_element_at,
    when,
    zip_with,
)

from sirena.functions.expressions import let, string_array_literal
from sirena.llm.arrays import text_bytes, iter_text_batches
from sirena.llm.documents import share, to_valid_utf8
from sirena.storage import materialize

MAX_LANGUAGES = 256
# Smoothing strength: the weight of the parent level's prior, as a pseudocount of pages.
PRIOR_PAGES = 4.0
# Prior confidence in a declared language or country-code TLD, before it is updated with crawl statistics.
HINT_CONFIDENCE = 0.8

# Most common language for each country-code TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "ec": "es",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pe": "es",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}

_NUM_FEATURES = 2**16
_TRIGRAM_PSEUDOCOUNT = 0.1
_EVIDENCE_LEVELS = ("declared", "suffix", "domain", "host")
_LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).islower() else 0 for byte in range(256)], np.uint32
)

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,10};"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]++))$"
)
_SUFFIX_PATTERN = r"\.([a-z][a-z0-9-]*+)$"


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram feature starting at each byte, and the text offsets. Feature 0 means no trigram."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = np.pad(_LETTER_BYTES.take(data), (0, 2))
    # Knuth's multiplicative hash, which maps a trigram without letters to 0.
    features = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(
        2654435761
    ) >> 16
    boundary_positions = np.concatenate([offsets - 2, offsets - 1])
    features[boundary_positions[boundary_positions >= 0]] = 0
    return features, offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in iter_text_batches(
                iter([batch["text"].filter(pc.equal(batch["lang"], language))])
            ):
                counts[language] = counts.get(language, 0) + np.bincount(
                    _extract_trigrams(texts)[0], minlength=_NUM_FEATURES
                )
    for language, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts[1:]) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "n": feature_counts[features],
            }
        )


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model holding log probabilities of 65,536 hashed trigrams per language (256 kB each)."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "TextModel":
        """Fit the model on trigram counts of ``text`` grouped by ``lang``. Rows missing either are ignored."""
        training_df = labelled_df.dropna(subset="lang").select(
            lower("lang").alias("lang"), to_valid_utf8().alias("text")
        )
        if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"A model can tell at most {MAX_LANGUAGES} languages apart"
            )
        partial_counts_df = training_df.mapInArrow(
            _count_trigrams, "lang string, feature long, n long"
        )
        counts_table = (
            partial_counts_df.groupBy("lang", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages, language_indices = np.unique(
            counts_table["lang"].to_numpy(), return_inverse=True
        )
        counts = np.full((len(languages), _NUM_FEATURES), _TRIGRAM_PSEUDOCOUNT)
        counts[language_indices, counts_table["feature"].to_numpy()] += counts_table[
            "n"
        ].to_numpy()
        # Each letter appears in three trigrams, so divide by 3 to count its evidence only once.
        weights = np.log(counts / counts.sum(axis=1, keepdims=True)) / 3
        weights[:, 0] = 0
        return cls(languages.tolist(), weights.astype(np.float32))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) matrix of log likelihoods. A text without letters gets a row of zeros."""
        features, offsets = _extract_trigrams(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        non_empty = np.diff(offsets) > 0
        for column, weights in zip(scores.T, self.weights):
            column[non_empty] = np.add.reduceat(
                weights.take(features), offsets[:-1][non_empty], dtype=np.float64
            )
        return scores


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _l1_normalize(values: Column) -> Column:
    return let(
        values,
        lambda arr: let(
            _array_sum(arr), lambda total: transform(arr, lambda x: x / total)
        ),
    )


def _smooth_with_prior(votes: Column, share: Column) -> Column:
    return votes + PRIOR_PAGES * share


def _softmax(scores: Column) -> Column:
    return _l1_normalize(
        let(
            array_max(scores),
            lambda max_score: transform(scores, lambda score: exp(score - max_score)),
        )
    )


def _with_text_evidence(df: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with its log likelihoods and ``vote``, the text-only posterior (all zeros without text)."""
    broadcast_model = share(df.sparkSession, model)

    @arrow_udf("array<double>")
    def log_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            yield pa.array(
                list(broadcast_model.value.log_likelihoods(texts)),
                pa.list_(pa.float64()),
            )

    scores = col("text_scores")
    scored_df = df.withColumn("text_scores", log_likelihoods(to_valid_utf8())).drop(
        "text"
    )
    return scored_df.withColumn(
        "vote", when(array_min(scores) < 0, _softmax(scores)).otherwise(scores)
    )


def _combine_evidence(df: DataFrame, id_column: str, model: TextModel) -> DataFrame:
    """Predict each row's language from its ``text`` and one nullable column per evidence level."""
    languages = string_array_literal(model.languages)
    num_languages = len(model.languages)
    evidence_df = materialize(_with_text_evidence(df, model))

    def sum_votes(votes: str) -> Column:
        return array(
            *(coalesce(F.sum(col(votes)[i]), lit(0.0)) for i in range(num_languages))
        ).cast("array<double>")

    def smooth_votes(votes: Column, parent_prior: Column) -> Column:
        other_votes = zip_with(
            votes, "vote", lambda total, own_vote: greatest(total - own_vote, lit(0.0))
        )
        return let(
            parent_prior,
            lambda prior: coalesce(
                _l1_normalize(zip_with(other_votes, prior, _smooth_with_prior)), prior
            ),
        )

    def build_hint_prior(hint: Column) -> Column:
        def apply_hint(language: Column, share: Column) -> Column:
            return (
                when(language == hint, HINT_CONFIDENCE).otherwise(0.0)
                + (1 - HINT_CONFIDENCE) * share
            )

        return _l1_normalize(zip_with(languages, "crawl_prior", apply_hint))

    def argmax_language(values: Column | str) -> Column:
        return get(
            languages, (array_position(values, array_max(values)) - 1).cast("int")
        )

    group_votes_df = materialize(
        evidence_df.groupBy(*_EVIDENCE_LEVELS).agg(sum_votes("vote").alias("votes"))
    )
    crawl_votes = lit(
        group_votes_df.agg(sum_votes("votes"), count("*")).first()[0]
    ).cast("array<double>")
    joined_df = evidence_df
    for level in _EVIDENCE_LEVELS:
        # Materializing gives Spark size statistics, so it broadcasts small aggregates and otherwise splits skewed keys.
        level_votes_df = materialize(
            group_votes_df.groupBy(level).agg(
                sum_votes("votes").alias(f"{level}_votes")
            )
        )
        joined_df = joined_df.join(level_votes_df, level, "left")

    suffix_to_language = map_from_arrays(
        string_array_literal(SUFFIX_LANGUAGES),
        string_array_literal(SUFFIX_LANGUAGES.values()),
    )
    host_prior = build_hint_prior(try_element_at(suffix_to_language, col("suffix")))
    for level in _EVIDENCE_LEVELS[1:]:
        host_prior = smooth_votes(col(f"{level}_votes"), host_prior)
    priors_df = joined_df.withColumn(
        "crawl_prior",
        smooth_votes(
            crawl_votes, array_repeat(lit(1 / max(num_languages, 1)), num_languages)
        ),
    )
    priors_df = priors_df.withColumns(
        {
            "host_prior": host_prior,
            "given_declared": smooth_votes(
                col("declared_votes"), build_hint_prior(col("declared"))
            ),
        }
    )
    log_posterior = expr(
        "transform(text_scores, (text, i) -> text + ln(given_declared[i] / crawl_prior[i] * host_prior[i]))"
    )
    return priors_df.withColumn("posterior", let(log_posterior, _softmax)).select(
        id_column,
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        when(array_max("vote") > 0, argmax_language("vote")).alias("text_language"),
        col("declared").alias("declared_language"),
        argmax_language("host_prior").alias("host_language"),
        "host",
        map_from_arrays(languages, "posterior").alias("probabilities"),
    )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return the ``language`` and ``confidence`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The output also includes all ``probabilities`` and the prediction of each signal on its own: ``text_language``,
    ``declared_language`` and ``host_language``. Null, empty or unparseable evidence is ignored, so a page with no
    evidence gets the crawl's most common language. Texts are never truncated. Ties are broken alphabetically,
    and a model with no languages predicts null. Null ids and duplicate rows are treated as ordinary pages,
    extra columns are ignored, and empty input yields no rows.
    """

    def extract_or_null(text: Column | str, pattern: str) -> Column:
        return nullif(regexp_extract(text, pattern, 1), lit(""))

    parsed_df = pages.select(
        "page_id",
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        lower(
            coalesce(
                *(
                    extract_or_null("html", pattern)
                    for pattern in _LANG_DECLARATION_PATTERNS
                )
            )
        ).alias("declared"),
        btrim(extract_or_null(lower("url"), _HOST_PATTERN), lit(".")).alias("host"),
    )
    features_df = parsed_df.withColumns(
        {
            "domain": extract_or_null("host", _DOMAIN_PATTERN),
            "suffix": extract_or_null("host", _SUFFIX_PATTERN),
        }
    )
    return _combine_evidence(features_df, "page_id", model)


def identify_document_languages(documents: DataFrame, model: TextModel) -> DataFrame:
    """Like ``identify_languages``, but by ``doc_id`` for plain text with no markup or URL. Uses ``source`` as the host."""
    null_columns = [
        lit(None).cast("string").alias(level)
        for level in _EVIDENCE_LEVELS
        if level != "host"
    ]
    return _combine_evidence(
        documents.select("doc_id", "text", col("source").alias("host"), *null_columns),
        "doc_id",
        model,
    )
