"""Language identification for whole documents and for the spans of mixed-language text.

A word's script narrows down its candidate languages, and a naive Bayes model over character
n-grams scores the candidates. The Viterbi algorithm then labels all words of a text jointly, with a
penalty for every language switch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    struct,
)

from pricetide.llm.arrays import (
    to_list_array,
    deduplicate_rows,
    rebatch_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)
from pricetide.llm.columns import select_id_and_text

UNDETERMINED = "und"

# The main Unicode blocks of each script. All other letters count as one additional script.
SCRIPT_RANGES = {
    "Latin": ((0x0000, 0x036F), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x2FA1F)),
}

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 17
# Feature index layout: hashed n-gram buckets first, then scripts.
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + len(SCRIPT_RANGES) + 1
_SMOOTHING = 0.1
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<lang string, start long, end long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed n-grams, and a mask of the scripts each language uses.

    The model takes 0.5 MB per language, regardless of corpus size.
    """

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    docs: DataFrame, min_script_share: float = 0.02, max_languages: int = 250
) -> LanguageModel:
    """Fit a model from the n-gram and script counts of every `text` with a non-null `lang`.

    Labels whose texts contain no letters are skipped. A language is a candidate for each script that
    makes up at least `min_script_share` of its words. To bound the model size, raises ValueError if
    there are more than `max_languages` labels.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in rebatch_by_size(batches):
            words = _TokenizedTexts(batch["text"])
            labels = batch["lang"].dictionary_encode()
            word_labels = labels.indices.to_numpy()[
                offsets_to_row_indices(words.offsets)
            ]
            for label, language in enumerate(labels.dictionary.to_pylist()):
                totals[language] = totals.get(language, 0) + words.feature_counts(
                    word_labels == label
                )
        for language, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(feature_ids)),
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )

    labelled_docs = docs.filter(isnotnull("lang"))
    if labelled_docs.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"There are more than {max_languages} different values of lang"
        )
    texts = select_id_and_text(labelled_docs, col("lang").cast("string"))
    partial_counts = texts.mapInArrow(
        count_features, "lang string, feature long, n double"
    )
    total_counts = partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    entry = struct(col("feature").cast("int").alias("feature"), "n")
    table = (
        total_counts.groupBy("lang")
        .agg(collect_list(entry).alias("entries"))
        .toArrow()
        .sort_by("lang")
    )

    counts = np.zeros((len(table), _NUM_FEATURES))
    for row, entries in zip(counts, table["entries"], strict=True):
        row[entries.values.field("feature").to_numpy()] = entries.values.field(
            "n"
        ).to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts, [_NUM_NGRAM_BUCKETS], axis=1)
    )
    # Smooth relative frequencies, not counts, so unseen n-grams do not favour the language with the least text.
    return LanguageModel(
        table["lang"].to_pylist(),
        np.log(ngram_freqs + _SMOOTHING / _NUM_NGRAM_BUCKETS).astype(np.float32),
        script_freqs >= min_script_share,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for each row of `docs`, predicted from `text` only.

    `spans` are single-language segments, as code point offsets from their first letter to their last.
    `lang_pred` is the language with the most letters, with ties broken alphabetically. `score` is its
    share of the letters, weighting each span by its posterior probability. `switch_penalty` is in nats.

    Null texts and texts without letters get `und` with score 0, as does every text if the model has
    no languages. Other columns are ignored, and duplicate rows are preserved.
    """
    if not model.languages:
        undetermined_row = struct("doc_id", lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
        return docs.select(inline(array(undetermined_row)))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(**broadcast_model.value)
        for batch in rebatch_by_size(
            batches, (32 << 20) // max(len(local_model.languages), 8)
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_predict_languages(
                        _TokenizedTexts(batch["text"]), local_model, switch_penalty
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(predict_batches, _RESULT_SCHEMA)


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best label for each word, given one row of `scores` per word and each text's `offsets`.

    Decoding is vectorized across texts, one word per step. Texts are sorted by descending length,
    so the active texts at any step form a prefix.
    """
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    lengths = np.diff(offsets)[longest_first]
    step_offsets = lengths_to_offsets(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    )
    step_indices = offsets_to_row_indices(step_offsets)
    order = (
        offsets[longest_first][
            np.arange(len(step_indices)) - step_offsets[step_indices]
        ]
        + step_indices
    )
    step_bounds = list(pairwise(step_offsets.tolist()))

    # Forward pass: each word's row gets the best path score per label, relative to the best path overall.
    path_scores = scores[order]
    prev_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, end in step_bounds:
        step_scores = path_scores[start:end]
        step_scores += prev_scores[: end - start]
        step_scores -= np.maximum.reduce(step_scores, axis=1, keepdims=True)
        prev_scores = np.maximum(step_scores, -switch_penalty)

    # Backtracking: a word takes the next word's label unless switching scores higher.
    labels = path_scores.argmax(axis=1)
    keeps_label = (path_scores >= -switch_penalty).ravel()
    row_offsets = np.arange(len(order)) * scores.shape[1]
    for (start, _), (next_start, next_end) in reversed(list(pairwise(step_bounds))):
        next_labels = labels[next_start:next_end]
        active = slice(start, start + next_end - next_start)
        np.copyto(
            labels[active],
            next_labels,
            where=keeps_label[row_offsets[active] + next_labels],
        )
    word_labels = np.empty_like(labels)
    word_labels[order] = labels
    return word_labels


class _TokenizedTexts:
    """Texts split into words: runs of letters and marks in one script. N-grams are hashed once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        lowercase, script_ids, is_letter = _build_character_tables(code_points)
        char_scripts = script_ids[code_points]
        run_offsets = find_run_offsets(char_scripts)
        is_word = char_scripts[run_offsets[:-1]] >= 0
        starts = run_offsets[:-1][is_word]
        ends = run_offsets[1:][is_word]
        text_starts = lengths_to_offsets([len(text) + 1 for text in strings])

        self.offsets = np.searchsorted(starts, text_starts)
        base_offsets = text_starts[offsets_to_row_indices(self.offsets)]
        self.starts = starts - base_offsets
        self.ends = ends - base_offsets
        self.script = char_scripts[starts]
        unique_words, unique_offsets, self.kind = deduplicate_rows(
            lowercase[code_points[char_scripts >= 0]], lengths_to_offsets(ends - starts)
        )
        self.letters = row_sums(is_letter[code_points].astype(np.int32), run_offsets)[
            is_word
        ]
        self._gram_offsets = unique_offsets + np.arange(len(unique_offsets))
        self._grams = _hash_ngrams(np.insert(unique_words, unique_offsets[1:], 0))

    def feature_counts(self, word_mask: np.ndarray) -> np.ndarray:
        """Count each n-gram and script in the words selected by `word_mask`."""
        word_counts = np.bincount(
            self.kind[word_mask], minlength=len(self._gram_offsets) - 1
        )
        weights = np.repeat(word_counts, np.diff(self._gram_offsets))
        nonzero = np.flatnonzero(weights)
        counts = sum(
            np.bincount(ngrams[nonzero], weights[nonzero], _NUM_FEATURES)
            for ngrams in self._grams
        )
        return (
            counts
            + np.bincount(
                _NUM_NGRAM_BUCKETS + self.script[word_mask].astype(np.intp),
                minlength=_NUM_FEATURES,
            )
        ).astype(float)

    def scores(self, gram_scores: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood per language, averaged over n-gram lengths, relative to its best language."""
        totals = [
            row_sums(
                sum(log_probs[ngrams] for ngrams in self._grams), self._gram_offsets
            )
            for log_probs in gram_scores
        ]
        scores = np.column_stack(totals) / _MAX_NGRAM_LENGTH
        return (scores - scores.max(axis=1, keepdims=True))[self.kind]


def _build_character_tables(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables for the given code points: lowercase form, script ID (-1 outside words) and letter flag."""
    counts = np.bincount(code_points)
    lowercase = np.zeros(len(counts), np.uint32)
    script_ids = np.full(len(counts), -1, np.int8)
    is_letter = counts < 0
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase[code_point], script_ids[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                len(SCRIPT_RANGES),
                category == "L",
            )
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            block = script_ids[first : last + 1]
            block[block >= 0] = script_id
    return lowercase, script_ids, is_letter


def _hash_ngrams(code_points: np.ndarray) -> list[np.ndarray]:
    """Hash the n-gram ending at each position of zero-terminated words, returning one array per n-gram length.

    The 0 marks both word boundaries, and no n-gram extends past it into the previous word.
    """
    is_word_start = np.roll(code_points, 1) == 0
    ngrams = []
    prefix_hashes = np.zeros_like(code_points)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (prefix_hashes + code_points + np.uint32(length << 21)) * np.uint32(
            0x9E3779B1
        )
        ngrams.append((hashes >> np.uint32(32 - _NGRAM_HASH_BITS)).astype(np.intp))
        prefix_hashes = np.where(is_word_start, np.uint32(0), np.roll(hashes, 1))
    return ngrams


def _predict_languages(
    words: _TokenizedTexts, model: LanguageModel, switch_penalty: float
) -> dict[str, pa.Array]:
    # If no language in the model uses a script, all languages are candidates for it.
    is_candidate = (model.uses_script | ~model.uses_script.any(axis=0)).T
    scores = words.scores(model.gram_scores)
    scores = np.where(
        is_candidate[words.script],
        np.maximum(scores, _EXCLUDED_SCORE / 2),
        _EXCLUDED_SCORE,
    )
    labels = viterbi(scores, words.offsets, switch_penalty)
    text_indices = offsets_to_row_indices(words.offsets)

    span_offsets = find_run_offsets(text_indices, labels)
    span_starts = span_offsets[:-1]
    span_letters = row_sums(words.letters, span_offsets)
    span_scores = row_sums(scores.astype(float), span_offsets)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    posteriors = likelihoods[
        np.arange(len(span_starts)), labels[span_starts]
    ] / likelihoods.sum(axis=1)
    letter_counts, weighted_counts = np.zeros(
        (2, len(words.offsets) - 1, len(model.languages))
    )
    np.add.at(
        letter_counts, (text_indices[span_starts], labels[span_starts]), span_letters
    )
    np.add.at(
        weighted_counts,
        (text_indices[span_starts], labels[span_starts]),
        span_letters * posteriors,
    )

    label_names = pa.array([*model.languages, UNDETERMINED])
    top_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    fields = [
        label_names.take(labels[span_starts]),
        words.starts[span_starts],
        words.ends[span_offsets[1:] - 1],
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"]).filter(
        span_letters > 0
    )
    return {
        "lang_pred": label_names.take(
            np.where(total_letters > 0, top_labels, len(model.languages))
        ),
        "score": pa.array(
            weighted_counts[np.arange(len(top_labels)), top_labels]
            / np.maximum(total_letters, 1)
        ),
        "spans": to_list_array(
            spans, np.searchsorted(span_starts[span_letters > 0], words.offsets)
        ),
    }
