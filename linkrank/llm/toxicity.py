"""Toxicity scoring with a support vector machine (SVM) and a subsequence string kernel.

The SVM classifies sentences. The kernel between two sentences is the sum of the word kernel over their word pairs. With
Nyström landmarks, a sentence's margin reduces to a sum of word scores, and each distinct word is scored once. A
document's score combines its highest margin, the total evidence across its sentences, and the density of that evidence.

Labels are per document, so training uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2003). Every
sentence of a clean document is a negative example, and the sentences of a toxic document that the current model scores
highest are positive examples.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    split,
    struct,
    tanh,
    xxhash64,
)

from linkrank.llm.batches import (
    WordCache,
    expand_runs,
    make_batch_udf,
    cache_per_worker,
    slice_by_bytes,
)
from linkrank.llm.frames import unused_column_name, text_or_empty, with_struct_fields
from linkrank.llm.string_kernel import LandmarkKernel
from linkrank.plans.lineage import staged
from linkrank.plans.ordering import take_ordered

_MAX_SENTENCE_WORDS = 32
_STEM_LENGTHS = (5, 7)

# Longer runs without whitespace are split into several tokens to bound the kernel's memory use.
_MAX_TOKEN_CHARS = 256
_OVERLONG_TOKEN_PATTERN = rf"([^[:space:]]{{{_MAX_TOKEN_CHARS}}})([^[:space:]])"

_MAX_EXAMPLE_CHARS = 4_096
_TEXT_BATCH_BYTES = 4 << 20
_MAX_REPORTED_SENTENCES = 5
_TRAINING_PASSES, _NEWTON_STEPS = 4, 20
_SENTENCE_PENALTY, _POOLING_PENALTY = 0.25, 1.0

# Margins are clipped to this value to limit the influence of any one sentence.
_MAX_MARGIN = 2.0

# Slope of the logistic function that maps margin to score. The decision boundary is at score 0.5.
_STEEPNESS = 4.0


class ToxicityModel(NamedTuple):
    """Model parameters. A sentence's margin is ``bias`` plus the weighted kernel sum over its words and the landmarks.

    ``pooling`` holds the weights of the three document-level signals, followed by their bias.
    """

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    pooling: tuple[float, ...] = (1.0, 0.0, 0.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, toxic at 0.5 or above) and the normalised text of up to five ``worst_sentences``.

    Only ``text`` is read, without truncation. Text that is null or has no letters is scored as an empty sentence.
    """
    temp_column = unused_column_name(docs)
    prediction, (*weights, bias) = col(temp_column), model.pooling
    margin = sum(
        (prediction.signals[i] * weight for i, weight in enumerate(weights)), lit(bias)
    )
    score = (1 + tanh(margin * _STEEPNESS / 2)) / 2
    result = struct(
        score.alias("score"), prediction.worst_sentences.alias("worst_sentences")
    )
    return with_struct_fields(
        docs.withColumn(temp_column, _prediction_column(docs, model)), result
    ).drop(temp_column)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    documents_per_class: int = 3_000,
    n_landmarks: int = 768,
) -> ToxicityModel:
    """Fit a model on up to ``documents_per_class`` documents from each class, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other values are ignored, and conflicting labels resolve to 1.
    Without toxic examples, the model classifies everything as clean. Executors select up to five sentences per
    document in each pass, and only those are collected to the driver for fitting.
    """
    with staged(
        _sample_training_documents(docs, labels, documents_per_class)
    ) as sample:
        model = _build_initial_model(sample, n_landmarks)
        if not model.weights.any():
            return model
        featurize, whitening = _build_nystroem_map(model.landmarks)
        clean = {""}
        for _ in range(_TRAINING_PASSES):
            examples = _collect_training_examples(sample, model)
            clean |= {
                sentence
                for row in examples
                if not row.toxic
                for sentence in row.worst_sentences
            }
            toxic = {
                sentence for row in examples for sentence in row.worst_sentences
            } - clean
            targets = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
            *coefficients, bias = _fit_svm(
                featurize([*sorted(toxic), *sorted(clean)]), targets, _SENTENCE_PENALTY
            )
            model = ToxicityModel(model.landmarks, whitening @ coefficients, bias)
        examples = _collect_training_examples(sample, model)
    targets = np.array([1.0 if row.toxic else -1.0 for row in examples])
    return model._replace(
        pooling=_fit_svm(
            np.array([row.signals for row in examples]), targets, _POOLING_PENALTY
        )
    )


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    get_scorer = cache_per_worker(
        docs.sparkSession, _ToxicityScorer, model.landmarks, model.weights, model.bias
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_scorer().verdicts(texts[chunk])
                for chunk in slice_by_bytes(texts, _TEXT_BATCH_BYTES)
            ]
        )

    predict_udf = make_batch_udf(
        predict_batch, "struct<signals: array<double>, worst_sentences: array<string>>"
    )
    return predict_udf(make_valid_utf8(text_or_empty()))


def _collect_training_examples(sample: DataFrame, model: ToxicityModel) -> list[Row]:
    """Collect predictions for the sample, dropping sentences too long to be natural language."""
    valid_sentences = F.filter(
        "worst_sentences", lambda sentence: F.length(sentence) <= _MAX_EXAMPLE_CHARS
    )
    predictions = sample.select(
        "toxic", _prediction_column(sample, model).alias("verdict")
    ).select("toxic", "verdict.*")
    return sorted(predictions.withColumn("worst_sentences", valid_sentences).collect())


class _ToxicityScorer:
    def __init__(self, landmarks: list[str], weights: np.ndarray, bias: float):
        self._kernel = LandmarkKernel(landmarks)
        self._weights = weights
        self._bias = bias
        self._scores = WordCache(self._score_tokens, pa.float64(), 24 << 20)

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        tokens, text_bounds = _tokenize(texts)
        sentence_bounds = _find_sentence_bounds(tokens, text_bounds)
        margins = self._bias + np.add.reduceat(
            self._scores(tokens).to_numpy(), sentence_bounds[:-1]
        )
        text_starts = np.searchsorted(sentence_bounds, text_bounds)
        text_indices, ranks = expand_runs(np.diff(text_starts))
        sort_order = np.lexsort((-margins, text_indices))
        margins = np.minimum(margins[sort_order], _MAX_MARGIN)
        evidence = np.add.reduceat(
            np.square(np.maximum(margins + 1, 0) / 2), text_starts[:-1]
        )
        density = evidence / (np.diff(text_bounds) / _MAX_SENTENCE_WORDS + 1)
        signals = pa.array(
            np.column_stack(
                [margins[text_starts[:-1]], np.log1p(evidence), np.sqrt(density)]
            ).tolist()
        )

        top_indices = np.flatnonzero(
            (ranks == 0) | ((ranks < _MAX_REPORTED_SENTENCES) & (margins > 0))
        )
        sentences = pa.ListArray.from_arrays(sentence_bounds, tokens).take(
            sort_order[top_indices]
        )
        words = pa.ListArray.from_arrays(
            sentences.offsets, _normalize_tokens(sentences.values)
        )
        top_sentences = pa.ListArray.from_arrays(
            np.searchsorted(top_indices, text_starts), pc.binary_join(words, " ")
        )
        return pa.StructArray.from_arrays(
            [signals, top_sentences], ["signals", "worst_sentences"]
        )

    def _score_tokens(self, tokens: pa.Array) -> pa.Array:
        blocks = self._kernel.rows(_normalize_tokens(tokens).to_pylist())
        return pa.array(np.concatenate([rows @ self._weights for rows in blocks]))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and return the tokens and each text's offsets, collapsing consecutive duplicate tokens."""
    texts = pc.replace_substring(pc.ascii_lower(texts.cast(pa.string())), "\n", ".\n")
    token_lists = pc.ascii_split_whitespace(texts)
    if pc.max(pc.binary_length(token_lists.values)).as_py() > _MAX_TOKEN_CHARS:
        token_lists = pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, _OVERLONG_TOKEN_PATTERN, r"\1 \2")
        )
    tokens, text_bounds = _join_spaced_letters(
        token_lists.values, token_lists.offsets.to_numpy()
    )
    is_run_start = np.concatenate(
        [[True], pc.not_equal(tokens[1:], tokens[:-1]), [True]]
    )
    is_run_start[text_bounds] = True
    return tokens.filter(is_run_start[:-1]), np.cumsum(is_run_start)[text_bounds] - 1


def _join_spaced_letters(
    tokens: pa.Array, text_bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge runs of three or more single-character tokens by dropping the offsets between them."""
    is_single = pc.utf8_length(pc.ascii_rtrim(tokens, ".,!?")).to_numpy() == 1
    follows_single = np.append(False, is_single[1:] & is_single[:-1])
    follows_single[text_bounds[:-1]] = False
    continues_run = follows_single & (
        np.roll(follows_single, 1) | np.roll(follows_single, -1)
    )
    token_bounds = _split_long_spans(
        np.flatnonzero(np.append(~continues_run, True)), _MAX_TOKEN_CHARS
    )
    byte_offsets = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1)[
        token_bounds
    ]
    joined = pa.StringArray.from_buffers(
        len(token_bounds) - 1, pa.py_buffer(byte_offsets), tokens.buffers()[2]
    )
    return joined, np.searchsorted(token_bounds, text_bounds)


def _find_sentence_bounds(tokens: pa.Array, text_bounds: np.ndarray) -> np.ndarray:
    """Find sentence boundaries: terminal punctuation, the end of a line or text, or ``_MAX_SENTENCE_WORDS`` tokens."""
    ends_sentence = (
        pc.binary_length(pc.ascii_rtrim(tokens, ".!?")).to_numpy()
        < pc.binary_length(tokens).to_numpy()
    )
    return _split_long_spans(
        np.union1d(text_bounds, np.flatnonzero(ends_sentence) + 1), _MAX_SENTENCE_WORDS
    )


def _split_long_spans(bounds: np.ndarray, max_length: int) -> np.ndarray:
    """Insert boundaries so that no span is longer than ``max_length``."""
    span_indices, chunk_indices = expand_runs(-(-np.diff(bounds) // max_length))
    return np.append(bounds[span_indices] + chunk_indices * max_length, bounds[-1])


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(tokens), r"\PL+", "")


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, documents_per_class: int
) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "int(toxic)").filter("toxic IN (0, 1)")
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels = matched_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    toxic, clean = (
        take_ordered(
            doc_labels.filter(col("toxic") == is_toxic),
            [xxhash64("doc_id")],
            documents_per_class,
        )
        for is_toxic in (True, False)
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    # Deduplicate by MinHash signature: exact and near duplicates of a toxic text would make all its words look toxic.
    signature = expr(
        "array_min(transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2))))"
    )
    sampled_docs = texts.join(broadcast(toxic.union(clean)), "doc_id")
    return (
        sampled_docs.withColumn("words", split("text", r"\s+"))
        .select("text", "toxic", signature.alias("signature"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "signature")
        .groupBy("signature", "toxic")
        .agg(F.min("text").alias("text"))
    )


def _build_initial_model(sample: DataFrame, n_landmarks: int) -> ToxicityModel:
    """Select the landmarks and their initial weights.

    Three quarters are the words and stems most associated with toxic documents, weighted by that association. The rest
    are the most frequent words, from which the SVM learns what is non-toxic.
    """

    def extract_words(texts: pa.Array) -> pa.Array:
        tokenized = (_tokenize(texts[chunk]) for chunk in slice_by_bytes(texts))
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(bounds, _normalize_tokens(tokens))
                for tokens, bounds in tokenized
            ]
        )

    # Lower bound of the Wilson score interval (z = 3) for the toxic fraction of the documents that contain a word.
    wilson_lower_bound = expr(
        "(n_toxic + 4.5 - 3 * sqrt(n_toxic * (n - n_toxic) / n + 2.25)) / (n + 9)"
    )
    stems = [
        expr(f"transform(words, word -> left(word, {length}))")
        for length in _STEM_LENGTHS
    ]
    counts = (
        sample.select(
            "toxic",
            make_batch_udf(extract_words, "array<string>")("text").alias("words"),
        )
        .withColumn("words", array_distinct("words"))
        .select("toxic", explode(array_distinct(concat("words", *stems))).alias("word"))
        .filter(F.length("word").between(1, _MAX_EXAMPLE_CHARS))
        .groupBy("word")
        .agg(count("*").alias("n"), count_if("toxic").alias("n_toxic"))
        .select("word", "n", "n_toxic", wilson_lower_bound.alias("at_least"))
    )
    with staged(counts) as words:
        toxic_words = take_ordered(
            words.filter("n_toxic > 0"),
            [desc("at_least"), "word"],
            n_landmarks * 3 // 4,
        ).collect()
        common_words = take_ordered(
            words, [desc("n"), "word"], n_landmarks // 4
        ).collect()
    weights = {row.word: 0.0 for row in common_words} | {
        row.word: row.at_least**4 for row in toxic_words
    }
    return ToxicityModel(
        list(weights), np.array(list(weights.values())) / n_landmarks, -1.0
    )


def _build_nystroem_map(
    landmarks: list[str],
) -> tuple[Callable[[Sequence[str]], np.ndarray], np.ndarray]:
    """Return a sentence feature map whose inner products approximate the kernel, and its whitening matrix."""
    kernel = LandmarkKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(np.vstack(list(kernel.rows(landmarks))))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )

    def featurize(sentences: Sequence[str]) -> np.ndarray:
        word_lists = [sentence.split() for sentence in sentences]
        word_to_sentence, _ = expand_runs([len(words) for words in word_lists])
        sums = np.zeros((len(sentences), len(landmarks)), np.float32)
        offset = 0
        for rows in kernel.rows([word for words in word_lists for word in words]):
            sentence_indices, starts = np.unique(
                word_to_sentence[offset : offset + len(rows)], return_index=True
            )
            sums[sentence_indices] += np.add.reduceat(rows, starts)
            offset += len(rows)
        return sums @ whitening.astype(np.float32)

    return featurize, whitening


def _fit_svm(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[float, ...]:
    """Minimise the squared hinge loss with Newton steps over the support vectors. Return the weights, then the bias."""
    design_matrix = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    ridge = np.diag(np.append(np.ones(features.shape[1]), 1e-3)) / (2 * penalty)
    support_mask = np.ones(len(design_matrix), bool)
    for _ in range(_NEWTON_STEPS):
        active = design_matrix[support_mask]
        coefficients = np.linalg.solve(
            active.T @ active + ridge, targets[support_mask].astype(np.float32) @ active
        )
        prev_mask = support_mask
        support_mask = targets * (design_matrix @ coefficients.astype(np.float32)) < 1
        if (support_mask == prev_mask).all() or not support_mask.any():
            break
    return tuple(coefficients.tolist())
