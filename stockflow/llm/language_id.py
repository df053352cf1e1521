"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labeled documents. The weights are then trained on a
bounded sample using FTRL-Proximal (McMahan et al., 2013) with elastic-net penalties: shards of the
sample are trained in parallel, and their accumulators are averaged after each epoch. A fifth of the sample
is held out to fit the softmax temperature (Guo et al., 2017).
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.errors import ValidationError
from stockflow.llm.arrays import (
    FoldedTexts,
    to_list_array,
    build_case_folding_table,
    from_list_array,
    hash_slots,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from stockflow.llm.frames import (
    as_text,
    chunk_udf,
    as_generator,
    unique_column_name,
    with_struct_fields,
)
from stockflow.sources.scratch import staged

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3)
_BUCKET_BITS = 18
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``documents_per_language`` caps the number of distinct texts sampled.

    Every task holds a copy of the model, so inputs with more than ``max_languages`` labels are rejected up front.
    """

    documents_per_language: int = 2000
    max_languages: int = 256
    documents_per_shard: int = 1000
    epochs: int = 3
    steps_per_epoch: int = 120
    batch_size: int = 16
    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.05

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL-Proximal weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class Vectorizer:
    """Converts texts to L2-normalized TF-IDF vectors. Unseen n-grams map to feature 0, which has zero weight."""

    letters: np.ndarray
    feature_of_bucket: np.ndarray
    idf: np.ndarray

    def __call__(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the feature indices and TF-IDF values for each text."""
        rows, buckets, counts = _count_ngrams(texts, self.letters)
        features = self.feature_of_bucket[buckets]
        values = (1 + np.log(counts)) * self.idf[features]
        values /= np.sqrt(np.bincount(rows, values * values))[rows]
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return to_list_array(features, offsets), to_list_array(
            values.astype(np.float32), offsets
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier with at most 2**18 weights per language, regardless of corpus size."""

    languages: tuple[str, ...]
    vectorizer: Vectorizer
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: pa.Array, values: pa.Array) -> np.ndarray:
        """Return one row of temperature-scaled logits per vector."""
        indices, offsets = from_list_array(features)
        return (
            _sparse_dot(self.weights, indices, from_list_array(values)[0], offsets)
            / self.temperature
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability, or ``und`` and 0 for nulls."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        probs = _softmax(self.logits(*self.vectorizer(texts)))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        return np.where(is_valid, predictions, UNDETERMINED), np.where(
            is_valid, probs.max(axis=1).round(6), 0.0
        )


def train_language_model(
    docs_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on labeled rows whose text contains a letter. If there are none, the model has no languages."""
    labeled_df = docs_df.select(
        _text_if_has_letters(text_column).alias("text"),
        F.col(label_column).cast("string").alias("label"),
    )
    labeled_df = labeled_df.dropna().withColumn("hash", F.xxhash64("text"))
    counts_df = labeled_df.groupBy("label").agg(
        F.count("*").alias("rows"), F.count_distinct("hash").alias("texts")
    )
    label_counts = counts_df.take(config.max_languages + 1)
    if len(label_counts) > config.max_languages:
        raise ValidationError(
            f"{label_column} has more than {config.max_languages} values; is it a language?"
        )
    vectorizer = _fit_vectorizer(
        labeled_df, sum(counts.rows for counts in label_counts)
    )
    languages = tuple(sorted(counts.label for counts in label_counts))
    if not languages:
        return LanguageModel(languages, vectorizer, np.zeros((1, 0)))

    sample_df = _sample_per_language(
        labeled_df,
        [counts.texts for counts in sorted(label_counts)],
        languages,
        config.documents_per_language,
    )
    vectors_df = with_struct_fields(
        sample_df,
        chunk_udf(vectorizer, "features array<int>, values array<float>")("text"),
    )
    with staged(vectors_df.drop("text")) as examples_df:
        is_holdout = F.col("rank") % _CALIBRATION_INTERVAL == 0
        weights = _fit_weights(
            examples_df.filter(~is_holdout),
            (len(vectorizer.idf), len(languages)),
            config,
        )
        model = LanguageModel(languages, vectorizer, weights.astype(np.float32))
        return replace(
            model, temperature=_fit_temperature(examples_df.filter(is_holdout), model)
        )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based solely on the full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken by language name. All rows are preserved, including duplicates, and existing
    columns with the output names are overwritten.
    """
    return with_struct_fields(docs_df, _predict_language(model, text_column))


def drop_unidentified(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all the model's) with a score of at least ``min_score``.

    Columns are unchanged. By default, a model with no languages drops only texts that are null or have no letters.
    """
    if not model.languages and languages is None:
        return docs_df.filter(_text_if_has_letters(text_column).isNotNull())
    prediction_column = unique_column_name(docs_df, "language")
    is_allowed = F.col(prediction_column)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    scored_df = docs_df.withColumn(
        prediction_column, as_generator(_predict_language(model, text_column))
    )
    return scored_df.filter(
        is_allowed & (F.col(prediction_column)["score"] >= min_score)
    ).drop(prediction_column)


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    return chunk_udf(model.predict, "lang_pred string, score double")(
        _text_if_has_letters(text_column)
    )


def _text_if_has_letters(text_column: str) -> Column:
    return F.when(F.col(text_column).rlike(r"\p{L}"), as_text(text_column))


def _count_ngrams(
    texts: pa.Array, folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, hash bucket and count of each text's n-grams. Every text has at least one: a space."""
    folded = FoldedTexts.of(texts, folding_table, gap=max(_NGRAM_ORDERS))
    symbols = folded.symbols[folded.offsets[0] :].astype(np.uint64)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, np.diff(folded.offsets)
    )
    in_text = symbols.astype(bool)
    keys = []
    for order in _NGRAM_ORDERS:
        buckets = hash_slots(rolling_hashes(symbols, order), _BUCKET_BITS).astype(
            np.uint32
        )
        keys.append(
            (row_prefixes[: len(buckets)] | buckets)[
                in_text[: len(buckets)] & in_text[order - 1 :]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    unique_keys = unique_keys.astype(np.int64)
    return unique_keys >> _BUCKET_BITS, unique_keys & ((1 << _BUCKET_BITS) - 1), counts


def _fit_vectorizer(labeled_df: DataFrame, num_docs: int) -> Vectorizer:
    folding_table = build_case_folding_table("LM")

    def count_doc_freqs(texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        # Pre-aggregate the counts for the whole chunk and emit them on its first row.
        buckets, doc_freqs = np.unique(
            _count_ngrams(texts, folding_table)[1].astype(np.int32), return_counts=True
        )
        offsets = np.array([0, *[len(buckets)] * len(texts)])
        return to_list_array(buckets, offsets), to_list_array(doc_freqs, offsets)

    counts_df = with_struct_fields(
        labeled_df,
        chunk_udf(count_doc_freqs, "bucket array<int>, holders array<long>")("text"),
    )
    totals_df = (
        counts_df.select(F.inline(F.arrays_zip("bucket", "holders")))
        .groupBy("bucket")
        .sum("holders")
    )
    buckets, doc_freqs = (
        column.to_numpy() for column in totals_df.toArrow().sort_by("bucket").columns
    )
    bucket_to_feature = np.zeros(1 << _BUCKET_BITS, np.int32)
    bucket_to_feature[buckets] = 1 + np.arange(len(buckets))
    return Vectorizer(
        folding_table,
        bucket_to_feature,
        1 + np.log((1 + num_docs) / (1 + np.append(0, doc_freqs))),
    )


def _sample_per_language(
    labeled_df: DataFrame,
    distinct_counts: list[int],
    languages: tuple[str, ...],
    limit: int,
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language by hash, each with its label index and rank."""
    label_index = (
        F.array_position(F.lit(list(languages)), F.col("label")).cast("int") - 1
    )
    hash_fraction = F.pmod("hash", F.lit(1 << 40)) / (1 << 40)
    sampled_df = labeled_df.filter(
        hash_fraction * F.get(F.lit(distinct_counts), label_index) < limit
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    ranked_df = (
        sampled_df.select(label_index.alias("label"), "hash", "text")
        .distinct()
        .withColumn("rank", rank)
    )
    return ranked_df.filter(F.col("rank") <= limit)


def _fit_weights(
    examples_df: DataFrame, shape: tuple[int, int], config: TrainingConfig
) -> np.ndarray:
    num_shards = max(1, math.ceil(examples_df.count() / config.documents_per_shard))
    shards = examples_df.withColumn(
        "shard", F.pmod(F.xxhash64("hash"), F.lit(num_shards))
    ).groupBy("shard")
    z, n = np.zeros(shape), np.zeros(shape)
    for epoch in range(config.epochs):
        deltas_df = shards.applyInArrow(
            _make_shard_trainer(z, n, config, epoch), "cell long, z double, n double"
        )
        totals = deltas_df.groupBy("cell").sum("z", "n").toArrow()
        indices, z_delta, n_delta = (column.to_numpy() for column in totals.columns)
        z.flat[indices] += z_delta / num_shards
        n.flat[indices] += n_delta / num_shards
    return config.weights(z, n)


def _make_shard_trainer(
    initial_z: np.ndarray, initial_n: np.ndarray, config: TrainingConfig, seed: int
):
    """Build a function that trains on a shard for one epoch and returns the accumulator deltas."""

    def train(shard: pa.Table) -> pa.Table:
        z, n = initial_z.copy(), initial_n.copy()
        for labels, features, values, offsets in _iter_minibatches(
            shard.sort_by([("hash", "ascending")]), config, seed
        ):
            active, local_indices = np.unique(features, return_inverse=True)
            weights = config.weights(z[active], n[active])
            errors = _softmax(_sparse_dot(weights, local_indices, values, offsets))
            errors[np.arange(len(labels)), labels] -= 1
            class_gradients = [
                np.bincount(local_indices, values * np.repeat(error, np.diff(offsets)))
                for error in errors.T
            ]
            gradient = np.stack(class_gradients, axis=1)
            updated_n = n[active] + gradient**2
            z[active] += (
                gradient
                - (np.sqrt(updated_n) - np.sqrt(n[active])) / config.alpha * weights
            )
            n[active] = updated_n
        indices = np.flatnonzero(z != initial_z)
        return pa.table(
            {
                "cell": indices,
                "z": (z - initial_z).flat[indices],
                "n": (n - initial_n).flat[indices],
            }
        )

    return train


def _iter_minibatches(
    shard: pa.Table, config: TrainingConfig, seed: int
) -> Iterator[tuple[np.ndarray, ...]]:
    (features, offsets), (values, _) = from_list_array(
        shard["features"]
    ), from_list_array(shard["values"])
    labels = shard["label"].to_numpy()
    lengths = np.diff(offsets)
    shuffled_rows = np.random.default_rng(seed).permutation(len(labels))
    for rows in np.resize(shuffled_rows, (config.steps_per_epoch, config.batch_size)):
        indices = concat_ranges(offsets[rows], lengths[rows])
        yield labels[rows], features[indices], values[indices], lengths_to_offsets(
            lengths[rows]
        )


def _fit_temperature(examples_df: DataFrame, model: LanguageModel) -> float:
    """Find the temperature that minimizes log loss by bisection on its derivative. Return 1 for empty input."""
    logits_udf = chunk_udf(
        lambda *vectors: [list(model.logits(*vectors))], "logits array<double>"
    )
    scored = (
        with_struct_fields(examples_df, logits_udf("features", "values"))
        .select("label", "logits")
        .toArrow()
    )
    if not scored.num_rows:
        return 1.0
    logits = from_list_array(scored["logits"])[0].reshape(scored.num_rows, -1)
    # Label smoothing keeps the temperature above 0 when every example is classified correctly.
    smoothing = 1 / (scored.num_rows + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        scored["label"].to_numpy()
    ] + smoothing / logits.shape[1]
    low, high = 0.01, 100.0
    while high / low > 1.0001:
        mid = math.sqrt(low * high)
        is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _sparse_dot(
    weights: np.ndarray, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(
        weights.take(features, axis=0) * values[:, None], offsets[:-1], dtype=np.float64
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
