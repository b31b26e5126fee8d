"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored from its affixes, character n-grams and lexicon entry, and learned transition weights model the
dependency between adjacent words. Forward-backward computes per-word language probabilities, so a text may switch
language anywhere. A document's language is the one with the largest expected share of its words.

A word is a token delimited by ASCII whitespace that contains a letter; only its lowercased letters are used. Scripts
written without spaces are split into two-character words, so that a whole sentence isn't treated as one word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.llm.arrays import (
    to_list_array,
    iter_bounded_slices,
    get_byte_lengths,
    to_code_points,
    concat_ranges,
    release_memory,
    get_row_indices,
    mark_run_starts,
    splitmix64,
    get_row_offsets,
)
from aircheck.llm.crf import forward_backward
from aircheck.llm.frames import broadcast_if_small, stored
from aircheck.operators.ranking import top_k_per_group

UNDETERMINED = "und"

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 4
_LEXICON_MIN_COUNT = 3
_CELLS_PER_BATCH = 8 << 20

# Scripts written without spaces: Thai to Myanmar, Khmer, kana and Han, and the supplementary Han planes.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}\x{20000}-\x{3FFFF}"
)
_UNSPACED_WORD_PATTERN = f"[{_UNSPACED_SCRIPT_RANGES}]{{1,2}}"

_PASSAGE_PATTERN = rf"(?:(?:{_UNSPACED_WORD_PATTERN}|[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,40}}+)\s{{0,4}}+){{1,24}}"
_PASSAGES_PER_SEQUENCE = 4
_PASSAGES_PER_UPDATE = 96
_MIN_UPDATES = 40
_LEARNING_RATE = 0.05
_TRANSITION_RATE = 0.3
_WEIGHT_DECAY = 0.002


class _Spellings(NamedTuple):
    """Words as a ragged array of code points, each padded with a zero at both ends."""

    letters: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        positions = concat_ranges(0, self.lengths)
        return np.add.reduceat(
            self.letters * splitmix64(np.arange(self.lengths.max()))[positions],
            get_row_offsets(self.lengths),
        )

    def take(self, indices: np.ndarray) -> "_Spellings":
        lengths = self.lengths[indices]
        return _Spellings(
            self.letters[
                concat_ranges(get_row_offsets(self.lengths)[indices], lengths)
            ],
            lengths,
        )


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: each word's source text index and its index into the distinct ``forms``."""

    texts: np.ndarray
    numbers: np.ndarray
    forms: pa.Array
    spellings: _Spellings


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with per-language hashed feature ``weights``, ``transitions``, and a lexicon of sorted word hashes."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_classes: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``lang_pred`` and ``score``, the expected share of its words in that language."""
        tokens, marginals = self._tag(texts)
        expected_counts = np.zeros((len(texts), len(self.languages) + 1))
        for lang_index, probs in enumerate(marginals.T, start=1):
            expected_counts[:, lang_index] = np.bincount(
                tokens.texts, probs, len(texts)
            )
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(
            expected_counts.argmax(axis=1)
        )
        scores = expected_counts.max(axis=1) / np.maximum(
            expected_counts.sum(axis=1), 0.5
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(scores.round(4))], ["lang_pred", "score"]
        )

    def label(self, texts: pa.Array) -> pa.ListArray:
        """Label each ``word`` of each text with its most likely ``lang`` and that language's ``probability``."""
        tokens, marginals = self._tag(texts)
        probs = np.pad(marginals, ((0, 0), (1, 0)))
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        columns = [
            tokens.forms.take(tokens.numbers),
            predicted_langs,
            pa.array(np.float64(probs.max(axis=1)).round(4)),
        ]
        labelled = pa.StructArray.from_arrays(columns, ["word", "lang", "probability"])
        return to_list_array(labelled, np.bincount(tokens.texts, minlength=len(texts)))

    def in_steps(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Split a batch into chunks of whole texts to bound the size of the word-by-language matrix."""
        max_bytes = _CELLS_PER_BATCH // max(len(self.languages), 2)
        yield from (
            texts[chunk]
            for chunk in iter_bounded_slices(get_byte_lengths(texts), max_bytes)
        )
        release_memory()

    def features(self, spellings: _Spellings) -> np.ndarray:
        """Return hashed feature ids by n-gram length and character position; 0 means no feature.

        N-grams that include a word's leading or trailing zero are its prefixes and suffixes. No n-gram starts at the
        trailing zero, so that position holds the word's lexicon class.
        """
        letters, lengths = spellings
        remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
            len(letters)
        )
        features = np.empty((_MAX_NGRAM_LENGTH, len(letters)), np.uint32)
        ngram_hashes = np.ones(len(letters), np.uint32)
        for offset, row in enumerate(features):
            ngram_hashes = (ngram_hashes + np.roll(letters, -offset)) * 0x9E3779B1
            row[:] = (ngram_hashes >> (32 - _FEATURE_BITS)) * (remaining_chars > offset)
        word_hashes = spellings.hashes()
        lexicon_indices = np.searchsorted(self.lexicon, word_hashes, "right") - 1
        classes = np.where(
            self.lexicon[lexicon_indices] == word_hashes,
            self.lexicon_classes[lexicon_indices],
            0,
        )
        features[0, np.cumsum(lengths) - 1] = splitmix64(classes) >> (
            64 - _FEATURE_BITS
        )
        return features

    def scores(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-space emission score of each word for each language."""
        return np.add.reduceat(
            sum(self.weights.take(row, axis=0) for row in features),
            get_row_offsets(lengths),
        )

    def _tag(self, texts: pa.Array) -> tuple[_TokenizedTexts, np.ndarray]:
        tokens = _tokenize(texts)
        if not self.languages or not len(tokens.numbers):
            return tokens, np.zeros((len(tokens.numbers), 0))
        scores = self.scores(
            self.features(tokens.spellings), tokens.spellings.lengths
        ).take(tokens.numbers, axis=0)
        return (
            tokens,
            forward_backward(
                scores, mark_run_starts(tokens.texts), self.transitions
            ).marginals,
        )


def train_language_model(
    labelled: DataFrame, max_passages: int = 8000, max_languages: int = 64
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Training uses at most ``max_passages`` passages of up to 24 words, sampled by hash and stratified evenly across the
    ``max_languages`` most frequent languages. Passages are concatenated into code-switched sequences to learn the
    transition weights. If there are no labelled words, the model has no languages.
    """
    docs = labelled.select("lang", "text").dropna()
    doc_counts = dict(
        docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages)
    )
    if not doc_counts:
        return _fit([], [])
    passages_per_lang = max(max_passages // len(doc_counts), 1)
    sampling_rates = F.create_map(
        *(
            F.lit(value)
            for lang, count in doc_counts.items()
            for value in (lang, passages_per_lang / count)
        )
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sampled_docs = docs.filter(
        uniform_hash < F.try_element_at(sampling_rates, F.col("lang"))
    )
    passages = sampled_docs.select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
            "text"
        ),
    )
    passages = passages.distinct().withColumn("draw", F.xxhash64("lang", "text"))
    sample = sorted(
        top_k_per_group(passages, ["lang"], ["draw"], passages_per_lang)
        .select("draw", "lang", "text")
        .collect()
    )
    return _fit([row.lang for row in sample], [row.text for row in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` (0 to 1) columns, predicted from each row's full ``text``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.identify(chunk) for chunk in model.in_steps(texts)]
        )

    predictions = docs.withColumn("lang_pred", identify.asNondeterministic()("text"))
    return predictions.withColumns(
        {"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")}
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``words`` array with each ``word`` of the text, its ``lang`` and ``probability``; empty for null text."""

    @F.arrow_udf("array<struct<word: string, lang: string, probability: double>>")
    def label(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([model.label(chunk) for chunk in model.in_steps(texts)])

    return docs.withColumn("words", label("text"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows where one language accounts for at least ``min_score`` of the words.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    non_null_docs = docs.filter(F.isnotnull("text"))
    low_scoring = identify_languages(non_null_docs.select("text"), model).filter(
        (F.col("score") == 0) | (F.col("score") < min_score)
    )
    rejected_digests = broadcast_if_small(
        stored(low_scoring.select(F.sha2("text", 256).alias("digest")).distinct())
    )
    return non_null_docs.join(
        rejected_digests,
        F.sha2(non_null_docs["text"], 256) == rejected_digests["digest"],
        "left_anti",
    )


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts.fill_null(""), _UNSPACED_WORD_PATTERN, r" \0 ")
    )
    encoded = token_lists.flatten().dictionary_encode()
    code_points, lengths = to_code_points(pc.utf8_lower(encoded.dictionary))
    is_letter = np.strings.isalpha(code_points.view("U1"))
    form_indices = get_row_indices(lengths)[is_letter]
    letter_counts = np.bincount(form_indices, minlength=len(lengths))
    letters = np.zeros(len(form_indices) + 2 * len(letter_counts), np.uint32)
    letters[np.arange(len(form_indices)) + 2 * form_indices + 1] = code_points[
        is_letter
    ]
    token_ids = encoded.indices.to_numpy()
    is_word = (letter_counts > 0)[token_ids]
    text_indices = token_lists.value_parent_indices().to_numpy()[is_word]
    return _TokenizedTexts(
        text_indices,
        token_ids[is_word],
        encoded.dictionary,
        _Spellings(letters, letter_counts + 2),
    )


def _lexicon(
    word_hashes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a lexicon of frequent words, classified by top language and whether it has at least 80% of occurrences."""
    unique_hashes, word_ids = np.unique(word_hashes, return_inverse=True)
    counts = np.zeros((len(unique_hashes), labels.max() + 1))
    np.add.at(counts, (word_ids, labels), 1)
    totals = counts.sum(axis=1)
    classes = 1 + 2 * counts.argmax(axis=1) + (counts.max(axis=1) >= 0.8 * totals)
    is_frequent = totals >= _LEXICON_MIN_COUNT
    # Prepend a zero sentinel so that every lookup finds an entry at or below its hash.
    return np.insert(unique_hashes[is_frequent], 0, 0), np.insert(
        classes[is_frequent], 0, 0
    )


def _fit(langs: Sequence[str], passages: Sequence[str]) -> LanguageModel:
    """Fit the CRF with AdaGrad, maximising the conditional likelihood of randomly concatenated passages."""
    tokens = _tokenize(pa.array(passages, pa.string()))
    if not len(tokens.numbers):
        return LanguageModel((), *(np.zeros(0) for _ in range(4)))
    languages, passage_labels = np.unique(np.array(langs, object), return_inverse=True)
    labels = passage_labels[tokens.texts]
    n_languages = len(languages)
    weights = np.zeros((1 << _FEATURE_BITS, n_languages), np.float32)
    transitions = np.zeros((n_languages, n_languages), np.float32)
    lexicon = _lexicon(tokens.spellings.hashes()[tokens.numbers], labels)
    model = LanguageModel(tuple(languages), weights, transitions, *lexicon)

    passage_lengths = np.unique(tokens.texts, return_counts=True)[1]
    param_groups = [(weights, _LEARNING_RATE), (transitions, _TRANSITION_RATE)]
    squared_grad_sums = [np.full_like(params, 1e-3) for params, _ in param_groups]
    rng = np.random.default_rng(0)
    for _ in range(max(_MIN_UPDATES, len(passage_lengths) // _PASSAGES_PER_UPDATE)):
        batch_indices = rng.integers(len(passage_lengths), size=_PASSAGES_PER_UPDATE)
        positions = concat_ranges(
            get_row_offsets(passage_lengths)[batch_indices],
            passage_lengths[batch_indices],
        )
        is_start = mark_run_starts(
            get_row_indices(passage_lengths[batch_indices]) // _PASSAGES_PER_SEQUENCE
        )
        gradients = _compute_gradients(
            model,
            tokens.spellings.take(tokens.numbers[positions]),
            labels[positions],
            is_start,
        )
        for (params, learning_rate), squared_grad_sum, gradient in zip(
            param_groups, squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            params *= 1 - _WEIGHT_DECAY
            params += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model


def _compute_gradients(
    model: LanguageModel,
    spellings: _Spellings,
    labels: np.ndarray,
    is_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for the features and transitions."""
    features = model.features(spellings)
    posterior = forward_backward(
        model.scores(features, spellings.lengths), is_start, model.transitions
    )
    errors = np.eye(len(model.languages))[labels] - posterior.marginals
    word_indices = np.tile(get_row_indices(spellings.lengths), len(features))
    weight_grad = np.float32(
        [
            np.bincount(features.ravel(), error[word_indices], len(model.weights))
            for error in errors.T
        ]
    ).T
    weight_grad[0] = 0
    transition_grad = -posterior.expected_transitions(is_start, model.transitions)
    np.add.at(
        transition_grad, (labels[:-1][~is_start[1:]], labels[1:][~is_start[1:]]), 1
    )
    return weight_grad, transition_grad
