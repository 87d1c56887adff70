"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalized text.

Text is normalized to plain lowercase words. A single automaton matches all terms and exception
phrases, and terms inside an exception are ignored. The remaining weights are summed and divided
by the text length, and a logistic function converts that density to a probability.

The lexicon is seeded with a short English list and can learn terms in any language from labeled data.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from heapq import nsmallest
from typing import Self

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from wardhouse.llm.arrays import slice_batches
from wardhouse.llm.columns import doc_id, to_utf8_bytes
from wardhouse.llm.folding import CharFoldingTable
from wardhouse.operators.frames import summarize
from wardhouse.sources.scratch import materialize, scratch_scope

# Common English insults. A trailing * matches any suffix, and each weight is the probability that a use is abusive.
SEED_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 0.9,
    "disgusting": 0.5,
    "dumb": 0.6,
    "fuck*": 0.9,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "kill yourself": 1.0,
    "loser*": 0.7,
    "moron*": 1.0,
    "pathetic": 0.6,
    "scum*": 0.9,
    "shut up": 0.6,
    "stupid*": 0.8,
    "trash": 0.4,
    "worthless": 0.6,
}
# Harmless phrases that contain an insult.
EXCEPTION_PHRASES = (
    "bastard file",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)

THRESHOLD = 0.5
MAX_EXAMPLES = 100_000
MAX_TERMS = 50_000
# Added to every word count so that a single match does not dominate the score of a very short text.
SMOOTHING_WORDS = 50
# Minimum lift (toxic-to-clean frequency ratio) and log-likelihood ratio required to learn a term.
MIN_LIFT = 16
MIN_EVIDENCE = 8
_STEM_LENGTHS = range(4, 9)
_SIGNATURE_WORDS = 4
_PRIOR_STRENGTH = 0.02


class _TermMatcher:
    """Aho-Corasick term matcher. Treats l as i and then verifies each match, since 1 folds to i but can also mean l."""

    def __init__(self, terms: Mapping[str, float], exceptions: Sequence[str]):
        self._folding = CharFoldingTable()
        patterns: dict[str, float | None] = {
            self._pattern(term): weight for term, weight in terms.items()
        }
        self._automaton = Automaton()
        for pattern, weight in (
            patterns | dict.fromkeys(map(self._pattern, exceptions))
        ).items():
            if pattern.strip():
                key = pattern.replace("l", "i")
                self._automaton.add_word(
                    key, [*self._automaton.get(key, ()), (pattern, weight)]
                )
        self._automaton.make_automaton()

    def _pattern(self, term: str) -> str:
        return (
            " "
            + " ".join(self._folding.words(term))
            + ("" if term.endswith("*") else " ")
        )

    def _matches(self, normalized_text: str) -> Iterator[tuple[int, int, float | None]]:
        """Yield (start, inclusive end, weight) for each match. The weight is None for exception phrases."""
        for end, patterns in (
            self._automaton.iter(normalized_text.replace("l", "i"))
            if self._automaton
            else ()
        ):
            for pattern, weight in patterns:
                start = end - len(pattern) + 1
                candidate = normalized_text[start : end + 1]
                if candidate == pattern or all(
                    actual in (expected, "i")
                    for actual, expected in zip(candidate, pattern, strict=True)
                ):
                    yield start, end, weight

    def density(self, text: bytes) -> float:
        """Return the matched weight per 100 words. For terms starting at the same word, use the highest weight."""
        words = self._folding.words(text.decode(errors="replace"))
        weights, excluded_positions = {}, set()
        for start, end, weight in self._matches(f" {' '.join(words)} "):
            if weight is None:
                excluded_positions.update(range(start, end))
            else:
                weights[start] = max(weight, weights.get(start, 0))
        total = sum(
            weight
            for start, weight in weights.items()
            if start not in excluded_positions
        )
        return 100 * total / (len(words) + SMOOTHING_WORDS)


def _build_training_examples(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Join each text to its `toxic` label. Labels are capped and broadcast to avoid shuffling the text."""
    valid_labels_df = labels_df.select(doc_id(), F.col("toxic").cast("int")).dropna()
    sampled_labels_df = (
        summarize(valid_labels_df, ["doc_id"], toxic="max(toxic) > 0")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return documents_df.select(doc_id(), to_utf8_bytes().alias("text")).join(
        F.broadcast(materialize(sampled_labels_df)), "doc_id"
    )


def _extract_vocabularies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract each example's distinct words and a MinHash signature shared by duplicates and most near-duplicates."""
    folding_table = CharFoldingTable()
    for batch in slice_batches(batches, "text"):
        distinct_words = [
            dict.fromkeys(folding_table.words(text.decode(errors="replace")))
            for text in batch["text"].to_pylist()
        ]
        hashes = (
            map(xxh3_64_digest, map(str.encode, words)) for words in distinct_words
        )
        signatures = [
            b"".join(nsmallest(_SIGNATURE_WORDS, word_hashes)) for word_hashes in hashes
        ]
        joined_words = list(map(" ".join, distinct_words))
        yield pa.record_batch(
            {"toxic": batch["toxic"], "signature": signatures, "words": joined_words}
        )


def _count_terms(examples_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the toxic and clean document frequencies of each word and stem, plus their totals over all words.

    Examples are deduplicated so that rare words in a heavily duplicated toxic text are not learned as insults.
    A stem's toxic count excludes its most frequent word, so it must be supported by multiple words.
    """
    vocabularies_df = examples_df.mapInArrow(
        _extract_vocabularies, "toxic boolean, signature binary, words string"
    )
    deduplicated_df = summarize(
        vocabularies_df, ["toxic", "signature"], words="min(words)"
    ).where("words <> ''")
    occurrences_df = deduplicated_df.selectExpr(
        "toxic", "explode(split(words, ' ')) AS term"
    )
    word_counts_df = materialize(
        summarize(
            occurrences_df,
            ["term"],
            in_toxic="count_if(toxic)",
            in_clean="count_if(NOT toxic)",
        )
    )
    prefixes_df = word_counts_df.withColumn(
        "letters", F.explode(F.lit(list(_STEM_LENGTHS)))
    ).where("letters <= length(term)")
    stem_counts_df = summarize(
        prefixes_df.withColumn("term", F.expr("left(term, letters) || '*'")),
        ["term"],
        in_toxic="sum(in_toxic) - max(in_toxic)",
        in_clean="sum(in_clean)",
    )
    total_toxic, total_clean = word_counts_df.agg(
        F.sum("in_toxic"), F.sum("in_clean")
    ).first()
    return (
        word_counts_df.unionByName(stem_counts_df),
        total_toxic or 0,
        total_clean or 0,
    )


def _learn_term_weights(
    examples_df: DataFrame, known_terms: Mapping[str, float], max_terms: int
) -> dict[str, float]:
    """Extend `known_terms` with toxic terms learned from the examples, and reweight known words that have low lift."""
    counts_df, total_toxic, total_clean = _count_terms(examples_df)
    if not total_toxic or not total_clean:
        return dict(known_terms)

    def build_log_likelihood_expr(count_col: str, total: int) -> str:
        expected_expr = (
            f"(in_toxic + in_clean) * {total / (total_toxic + total_clean)}D"
        )
        return (
            f"IF({count_col} > 0, {count_col} * ln({count_col} / ({expected_expr})), 0)"
        )

    scored_df = counts_df.selectExpr(
        "*",
        f"in_toxic / (in_clean + 0.5D) * {total_clean / total_toxic}D AS lift",
        f"{build_log_likelihood_expr('in_toxic', total_toxic)} + {build_log_likelihood_expr('in_clean', total_clean)} AS evidence",
    )
    is_toxic = F.expr(f"lift >= {MIN_LIFT} AND evidence >= {MIN_EVIDENCE}")
    whole_words = [term for term in known_terms if not term.endswith("*")]
    is_false_positive = F.col("term").isin(whole_words) & F.expr(
        f"in_clean >= {MIN_EVIDENCE} AND lift < {MIN_LIFT}"
    )
    top_terms = (
        scored_df.where(is_toxic | is_false_positive)
        .orderBy(is_false_positive.desc(), F.desc("evidence"), "term")
        .head(max_terms)
    )
    return dict(known_terms) | {
        row.term: row.lift / (row.lift + MIN_LIFT) for row in top_terms
    }


def _fit_logistic_regression(
    feature_values: np.ndarray,
    toxic_counts: np.ndarray,
    total_counts: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit an intercept and slope to binned counts using Newton's method, with weak L2 regularization toward `prior`."""
    design_matrix = np.column_stack([np.ones_like(feature_values), feature_values])

    def compute_loss(coefs: np.ndarray) -> float:
        logits = design_matrix @ coefs
        return (
            total_counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + _PRIOR_STRENGTH / 2 * np.sum((coefs - prior) ** 2)
        )

    coefs = prior
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ coefs))
        gradient = design_matrix.T @ (
            total_counts * probabilities - toxic_counts
        ) + _PRIOR_STRENGTH * (coefs - prior)
        hessian = design_matrix.T * (
            total_counts * probabilities * (1 - probabilities)
        ) @ design_matrix + _PRIOR_STRENGTH * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - step / 2**halvings for halvings in range(20)), key=compute_loss
        )
    return coefs


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases and a logistic model over the square root of the term density."""

    terms: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -6.0
    slope: float = 7.0

    def density(self, text: Column | str = "text") -> Column:
        """Return the total weight of matched terms per 100 words of text."""
        terms = dict(self.terms)
        exceptions = tuple(self.exceptions)

        @F.arrow_udf("double")
        def matched_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _TermMatcher(terms, exceptions)
            for texts in batches:
                yield pa.array(
                    (matcher.density(text.as_py()) for text in texts), pa.float64()
                )

        return matched_density(to_utf8_bytes(text))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic. Null or empty text scores the same as text with no matches."""
        return 1 / (
            1 + F.exp(-(self.intercept + self.slope * F.sqrt(self.density(text))))
        )

    def trained(
        self,
        documents_df: DataFrame,
        labels_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> Self:
        """Return a copy of this lexicon with up to `max_terms` learned terms and a fitted logistic model.

        `labels_df` has doc_id and toxic (0 or 1) columns. At most `max_examples` labels are sampled by
        hashing the ID. Null labels are skipped, and documents with conflicting labels count as toxic.
        Nothing is learned unless both classes are present.
        """
        with scratch_scope(documents_df.sparkSession):
            examples_df = _build_training_examples(
                documents_df, labels_df, max_examples
            )
            learned_lexicon = replace(
                self, terms=_learn_term_weights(examples_df, self.terms, max_terms)
            )
            # Weights are at most 1, so rounding limits the collected histogram to about 1,000 bins.
            features_df = examples_df.select(
                "toxic", F.round(F.sqrt(learned_lexicon.density()), 2).alias("strength")
            )
            histogram = summarize(
                features_df, ["strength"], toxic="count_if(toxic)", count="count(*)"
            ).collect()
        feature_values, toxic_counts, total_counts = (
            np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        if not 0 < toxic_counts.sum() < total_counts.sum():
            return learned_lexicon
        intercept, slope = _fit_logistic_regression(
            feature_values,
            toxic_counts,
            total_counts,
            np.array([self.intercept, self.slope]),
        ).tolist()
        # Discard a fit that has a non-positive slope or flags texts with no matches: the terms are not predictive.
        return (
            replace(learned_lexicon, intercept=intercept, slope=slope)
            if intercept < 0 < slope
            else learned_lexicon
        )


def score_documents(documents_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return doc_id and the toxicity score for each input row, without a shuffle.

    Null or empty text gets the lowest score, and duplicate rows get identical scores.
    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    return documents_df.select(doc_id(), lexicon.score().alias("score"))


def drop_toxic(
    documents_df: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score strictly below `threshold`, preserving all columns."""
    return documents_df.where(lexicon.score() < threshold)
