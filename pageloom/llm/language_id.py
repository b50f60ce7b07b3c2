"""Word-based language identification with character n-gram backoff (based on HeLI, Jauhiainen et al.).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known character 5-grams, backing off to 4-grams and so on down to unigrams if none match.

The classifier always picks a language, even for gibberish. Such text can be detected because its in-vocabulary
rate is far lower than expected for the predicted language.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from pageloom.llm.batches import (
    slice_by_bytes,
    iter_texts,
    ranges,
    release_memory_after,
)
from pageloom.llm.frames import null_to_empty, checkpoint_table
from pageloom.operators.skew import repartition_by_keys
from pageloom.storage import collect_bounded

UNDETERMINED = "und"

_WORD = regex.compile(
    r"\p{L}[\p{L}\p{M}]{0,63}"
)  # Longer runs of letters are split into multiple words
_WHOLE_WORD = 0
_MAX_NGRAM_LENGTH = 5
_UNSEEN_LOG_FREQUENCY = math.log(1e-7)
_SMOOTHING_WORDS = 5  # Pseudocount of known words per text, since a few unknown words are weak evidence
_SPARK_HASH_SEED = 42
_SAMPLE_BUCKETS = 256
_SCORING_SLICE_BYTES = 1 << 19
_OUTPUT_COLUMNS = ["lang_pred", "score", "familiarity"]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Attributes:
        languages: Sorted language labels.
        features: One row per `gram` (n-gram length, 0 for whole words) and `feature`. For each language with the
            feature, `evidence` holds the language index and the log frequency gain over an unseen feature. Rows
            are sorted by `key`, a 64-bit hash, so tasks can binary search them without building an index.
        known_shares: Expected in-vocabulary rate on new text, per language.
    """

    languages: list[str]
    features: pa.Table
    known_shares: list[float]


def train_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_rows_per_language: int = 5120,
    max_entries: int = 500_000,
) -> LanguageModel:
    """Train a model from per-language word and n-gram counts, ignoring rows with a null label or no letters.

    Samples at most `max_rows_per_language` distinct texts per language by text hash. The model keeps the most
    frequent features per language and n-gram length, up to `max_entries` in total, which bounds the data that is
    collected and broadcast. Raises an error if there are too many labels to fit within that limit.
    """
    examples = labelled_docs.select(
        col(label_col).cast("string").alias("label"),
        null_to_empty(text_col).alias("text"),
    )
    sample = _sample_per_language(
        examples.filter("label IS NOT NULL"), max_rows_per_language
    )
    words = repartition_by_keys(
        sample.mapInArrow(_count_words, "label STRING, word STRING, count BIGINT"),
        "label",
        "word",
    )
    words = words.groupBy("label", "word").agg(F.sum("count").alias("count"))
    counts = checkpoint_table(_count_features(words), "language-features")
    entries_per_length = max_entries // (_MAX_NGRAM_LENGTH + 1)
    labels = collect_bounded(
        counts.select("label").distinct(), entries_per_length, "languages"
    )
    languages = sorted(row.label for row in labels)
    top_features = _select_top_features(
        counts, entries_per_length // max(1, len(languages))
    )
    evidence = struct(
        (array_position(lit(languages).cast("array<string>"), col("label")) - 1).alias(
            "language"
        ),
        greatest(
            log(col("count") / col("total")) - _UNSEEN_LOG_FREQUENCY, lit(0.0)
        ).alias("gain"),
    )
    features = top_features.groupBy("gram", "feature").agg(
        collect_list(evidence).alias("evidence")
    )
    keyed_features = features.selectExpr("*", "xxhash64(feature) ^ gram AS key")
    return LanguageModel(
        languages,
        keyed_features.toArrow().sort_by("key"),
        _known_shares(top_features, languages),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `familiarity` to `docs`, replacing any existing columns with those names.

    Reads only the text column and does not shuffle. `score` (0 to 1) is the predicted language's probability times
    the fraction of words that provided evidence, so text in an unknown script scores 0. Ties resolve to the first
    language. `familiarity` (0 to 1) compares the observed and expected in-vocabulary word counts for the predicted
    language. It is low for gibberish and for languages not seen in training, unless the text is very short.

    Null texts and texts without letters get 'und' with both metrics 0, as do all texts if the model has no languages.
    """
    prediction = _predict_language(docs, model, text_col)
    return docs.withColumns({name: prediction[name] for name in _OUTPUT_COLUMNS})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
    min_familiarity: float = 0.25,
) -> DataFrame:
    """Return the unmodified rows that meet both thresholds for one of `languages` (default: all model languages)."""
    prediction = _predict_language(docs, model, text_col)
    is_allowed = prediction["lang_pred"].isin(
        model.languages if languages is None else list(languages)
    )
    return docs.filter(
        is_allowed
        & (prediction["score"] >= min_score)
        & (prediction["familiarity"] >= min_familiarity)
    )


def _sample_per_language(examples: DataFrame, rows_per_language: int) -> DataFrame:
    """Downsample each language to about `rows_per_language` on read, then enforce the limit in small hash buckets."""
    num_buckets = max(1, min(_SAMPLE_BUCKETS, rows_per_language // 16))
    rates = examples.groupBy("label").agg(
        (lit(rows_per_language) / count("*")).alias("rate")
    )
    hashed = examples.join(
        checkpoint_table(rates, "language-rates"), "label"
    ).withColumn("draw", xxhash64("text"))
    sampled = hashed.filter(
        shiftrightunsigned("draw", 32) < col("rate") * 2.0**32
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("label", pmod("draw", num_buckets)).orderBy("draw")
    )
    return (
        sampled.withColumn("place", rank)
        .filter(f"place <= {rows_per_language // num_buckets}")
        .select("label", "text")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            counts = defaultdict(Counter)
            for label, text in zip(
                batch["label"][row_slice].to_pylist(),
                iter_texts(batch["text"][row_slice]),
            ):
                counts[label].update(_tokenize(text))
            for label, words in counts.items():
                if words:
                    yield pa.record_batch(
                        {
                            "label": [label] * len(words),
                            "word": [*words],
                            "count": [*words.values()],
                        }
                    )


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _count_features(words: DataFrame) -> DataFrame:
    """Count whole words and their character n-grams, padding with spaces to mark word boundaries in the n-grams."""
    padded = words.selectExpr("*", "concat(' ', word, ' ') AS padded")
    lengths = padded.selectExpr(
        "*", f"explode(sequence(0, least({_MAX_NGRAM_LENGTH}, length(padded)))) AS gram"
    )
    is_word = col("gram") == _WHOLE_WORD
    last_start = when(is_word, 1).otherwise(length("padded") - col("gram") + 1)
    positions = lengths.withColumn("start", explode(sequence(lit(1), last_start)))
    feature = when(is_word, col("word")).otherwise(
        expr("substring(padded, start, gram)")
    )
    features = positions.withColumn("feature", feature).filter("feature != ' '")
    return features.groupBy("label", "gram", "feature").agg(
        F.sum("count").alias("count")
    )


def _select_top_features(counts: DataFrame, max_features: int) -> DataFrame:
    """Select up to `max_features` most frequent features per language and n-gram length, with the group's `total`.

    Tied features are kept or dropped together. The cutoff comes from a histogram of the counts, so no task has to
    rank a whole vocabulary.
    """
    window = Window.partitionBy("label", "gram")
    histogram = counts.groupBy("label", "gram", "count").agg(
        count("*").alias("features")
    )
    ranked = histogram.withColumns(
        {
            "rank": F.sum("features").over(window.orderBy(desc("count"))),
            "total": F.sum(col("features") * col("count")).over(window),
        }
    )
    cutoffs = (
        ranked.filter(col("rank") <= max_features)
        .groupBy("label", "gram", "total")
        .agg(F.min("count").alias("least"))
    )
    return counts.join(
        checkpoint_table(cutoffs, "language-cuts"), ["label", "gram"]
    ).filter("count >= least")


def _known_shares(top_features: DataFrame, languages: list[str]) -> list[float]:
    """Compute a leave-one-out estimate of each language's in-vocabulary rate.

    A word in the sample counts as in-vocabulary if the model would have kept it without that occurrence.
    """
    frequent_words = top_features.filter(f"gram = {_WHOLE_WORD} AND count > least")
    in_vocab_rates = dict(
        frequent_words.groupBy("label").agg(F.sum("count") / F.max("total")).collect()
    )
    return [in_vocab_rates.get(language, 0.0) for language in languages]


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    if not model.languages:
        return struct(
            *(
                lit(value).alias(name)
                for name, value in zip(_OUTPUT_COLUMNS, (UNDETERMINED, 0.0, 0.0))
            )
        )
    languages = model.languages
    in_vocab_rates = model.known_shares
    features = docs.sparkSession.sparkContext.broadcast(
        model.features.select(["key", "evidence"])
    )

    @arrow_udf("lang_pred STRING, score DOUBLE, familiarity DOUBLE")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _LanguageScorer(languages, features.value, in_vocab_rates)
        slices = (
            texts[row_slice]
            for texts in batches
            for row_slice in slice_by_bytes(texts, _SCORING_SLICE_BYTES)
        )
        return release_memory_after(map(scorer.guess, slices))

    return predict_udf(null_to_empty(text_col))


class _LanguageScorer:
    """Applies a model to batches of texts, scoring each distinct word once per batch."""

    def __init__(
        self, languages: list[str], features: pa.Table, in_vocab_rates: list[float]
    ):
        self._languages = np.array(languages, object)
        self._known_shares = np.array(in_vocab_rates)
        self._keys = np.append(
            features["key"].to_numpy(), np.iinfo(np.int64).max
        )  # Sentinel keeps lookups in bounds
        evidence = features["evidence"].combine_chunks()
        self._offsets = evidence.offsets.to_numpy()
        self._entry_languages = evidence.values.field("language").to_numpy()
        self._entry_gains = evidence.values.field("gain").to_numpy()

    def guess(self, texts: pa.Array) -> pa.StructArray:
        words = [_tokenize(text) for text in iter_texts(texts)]
        lengths = np.array([len(text_words) for text_words in words])
        encoded = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()
        text_ids = np.repeat(np.arange(len(words)), lengths)
        word_ids = encoded.indices.to_numpy()
        gains, in_vocab = self._word_gains(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        totals = np.array(
            [
                np.bincount(text_ids, language_gains[word_ids], len(words))
                for language_gains in gains
            ]
        )
        informative_counts = np.bincount(
            text_ids, gains.any(axis=0)[word_ids], len(words)
        )
        # Words in a text are highly correlated, so divide the evidence by the square root of the word count.
        odds = np.exp((totals - totals.max(axis=0)) / np.sqrt(np.maximum(lengths, 1)))
        scores = informative_counts / np.maximum(lengths, 1) / odds.sum(axis=0)

        predicted_ids = totals.argmax(axis=0)
        known_counts = np.bincount(
            text_ids,
            in_vocab[word_ids] & (gains[predicted_ids[text_ids], word_ids] > 0),
            len(words),
        )
        expected_counts = self._known_shares[predicted_ids] * lengths
        familiarity = np.minimum(
            (known_counts + _SMOOTHING_WORDS) / (expected_counts + _SMOOTHING_WORDS), 1
        ) * (lengths > 0)
        labels = pa.array(
            np.where(lengths > 0, self._languages[predicted_ids], UNDETERMINED),
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores), pa.array(familiarity)], _OUTPUT_COLUMNS
        )

    def _word_gains(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a (language, word) matrix of mean feature gains and a mask of in-vocabulary words."""
        matches = list(self._back_off(words))
        word_ids, rows = map(np.concatenate, zip(*matches))
        entry_counts = self._offsets[rows + 1] - self._offsets[rows]
        entries = ranges(self._offsets[rows], entry_counts)
        flat_indices = self._entry_languages[entries] * len(words) + word_ids.repeat(
            entry_counts
        )
        sums = np.bincount(
            flat_indices, self._entry_gains[entries], len(self._languages) * len(words)
        )
        feature_counts, whole_word_counts = (
            np.bincount(ids, minlength=len(words)) for ids in (word_ids, matches[0][0])
        )
        return (
            sums.reshape(len(self._languages), len(words))
            / np.maximum(feature_counts, 1),
            whole_word_counts > 0,
        )

    def _back_off(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word ids, model rows) for whole words, then for successively shorter n-grams of unmatched words."""
        unmatched_ids = np.arange(len(words))
        word_ids, rows = self._look_up(unmatched_ids, words, _WHOLE_WORD)
        yield word_ids, rows
        for n in range(_MAX_NGRAM_LENGTH, 0, -1):
            unmatched_ids = unmatched_ids[~np.isin(unmatched_ids, word_ids)]
            padded = (f" {word} " for word in words[unmatched_ids])
            ngrams = [
                [word[start : start + n] for start in range(len(word) - n + 1)]
                for word in padded
            ]
            candidate_ids = unmatched_ids.repeat(
                np.fromiter(map(len, ngrams), np.int64)
            )
            word_ids, rows = self._look_up(
                candidate_ids, chain.from_iterable(ngrams), n
            )
            yield word_ids, rows

    def _look_up(
        self, word_ids: np.ndarray, features: Iterable[str], ngram_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids and model row indices of the features found in the model."""
        hashes = map(
            xxhash.xxh64_intdigest, map(str.encode, features), repeat(_SPARK_HASH_SEED)
        )
        keys = np.fromiter(hashes, np.uint64).view(np.int64) ^ ngram_length
        rows = np.searchsorted(self._keys, keys)
        is_known = self._keys[rows] == keys
        return word_ids[is_known], rows[is_known]
