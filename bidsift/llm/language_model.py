"""Score documents with a hidden Markov language model trained on the corpus itself.

All tokens in all documents are counted. Each word that accounts for at least ``min_share`` of the training tokens gets
its own symbol, with an emission probability per state. Words too rare to distinguish the states share one extra symbol,
whose emission probability is multiplied by the word's relative frequency among rare words. That factor is independent
of the state, so the forward recursion stays exact and the factor can be applied with a join. The vocabulary can
therefore grow without bound, while the model sent to tasks has at most ``1 / min_share`` symbols. Words are identified
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    ifnull,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from bidsift.llm.arrays import RaggedArray
from bidsift.llm.batches import map_texts, slice_batches
from bidsift.llm.corpus import select_texts
from bidsift.llm.hmm import HiddenMarkov
from bidsift.llm.words import WordOffsets
from bidsift.operators.skew import find_hot_keys, salted_join
from bidsift.session import Batches, materialize

MIN_SHARE = 5e-7
PSEUDO_COUNT = 0.5
_END_WORD = 0
_RARE_SYMBOL = 0
_BLOCK_ROWS = 64
# Per-task batch sizes: text slices for word counting, and bytes of symbols for training and for scoring.
_TALLIED_SLICES = 16
_TRAINING_BYTES = 1 << 20
_SCORING_BYTES = 8 << 20
_SEED_PHRASE, _SEED_STAYS = 16, 0.9


def score_documents(
    docs: DataFrame,
    held_out: Column,
    n_states: int = 8,
    n_iterations: int = 3,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score all rows.

    Each text is tokenized into ASCII-lowercased words plus an end token, so a null or blank text has one token.
    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-half smoothing) and ``score``
    (log10 probability under the hidden Markov model). Both models map all unseen words to one out-of-vocabulary word.

    Duplicate rows are counted each time, ids are ignored, and a null ``held_out`` is treated as false. With no
    training rows, every word is unseen and both scores are 0. Each text is trained on and scored in a single task,
    regardless of its length. Empty input produces an empty result.
    """
    if n_states < 1 or n_iterations < 0 or min_share <= 0:
        raise ValueError(
            "n_states and min_share must be positive, and n_iterations not negative"
        )
    texts = select_texts(docs, ifnull(held_out, lit(False)).alias("held_out"))
    vocabulary = Vocabulary.count(texts, min_share)
    encoded = vocabulary.encode(texts)
    model = train(
        encoded.where(~col("held_out")), vocabulary.unigram, n_states, n_iterations
    )

    score_fn = partial(_score_batches, model, np.log10(vocabulary.unigram))
    schema = "row long, doc_id long, held_out boolean, n_tokens long, base_score double, score double"
    scored = map_texts(encoded.drop("rare_words"), score_fn, schema)
    rare_log_prob = coalesce("spelling", lit(0.0))
    return scored.join(vocabulary.spell_rare(encoded), "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_tokens") - coalesce("n_unseen", lit(0))).alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + rare_log_prob).alias("base_score"),
        (col("score") + rare_log_prob).alias("score"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Materialized counts for all words, plus the bounded subset of common words that is sent to tasks."""

    counts: DataFrame
    n_tokens: int
    common_words: np.ndarray
    masses: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame, min_share: float) -> Vocabulary:
        partial_counts = map_texts(
            texts.select("text", "held_out"),
            _count_words,
            "word long, n_train long, n_rows long",
        )
        counts = partial_counts.groupBy("word").agg(
            F.sum("n_train").alias("n_train"), F.sum("n_rows").alias("n_rows")
        )
        counts = materialize(counts, "word-counts")
        n_tokens, n_words = counts.agg(
            zeroifnull(F.sum("n_train")), count_if(col("n_train") > 0)
        ).first()
        # Always treat words seen once as rare, so the model learns how often each state emits a new word.
        frequent = counts.where(col("n_train") >= max(2, min_share * n_tokens)).drop(
            "n_rows"
        )
        common_counts = frequent.toArrow().sort_by(
            [("n_train", "descending"), ("word", "ascending")]
        )
        smoothed_counts = common_counts["n_train"].to_numpy() + PSEUDO_COUNT
        rare_count = n_tokens + PSEUDO_COUNT * (n_words + 1) - smoothed_counts.sum()
        return cls(
            counts,
            n_tokens,
            common_counts["word"].to_numpy(),
            np.append(rare_count, smoothed_counts),
        )

    @property
    def unigram(self) -> np.ndarray:
        """The smoothed probability of each symbol."""
        return self.masses / self.masses.sum()

    def encode(self, texts: DataFrame) -> DataFrame:
        """Encode each text as ``symbols``, list its ``rare_words``, and materialize the result with a ``row`` id."""
        schema = "doc_id long, held_out boolean, symbols binary, rare_words array<long>"
        encoded = map_texts(texts, partial(_encode_batches, self.common_words), schema)
        return materialize(
            encoded.withColumn("row", monotonically_increasing_id()), "symbols"
        )

    def spell_rare(self, encoded: DataFrame) -> DataFrame:
        """For each ``row``, sum log10 P(word | rare) over its rare words and count those unseen in training."""
        occurrences = encoded.select("row", explode("rare_words").alias("word"))
        # Common words never occur here, but a word that appears only in held-out texts can still be a hot key.
        hot_keys = find_hot_keys(
            self.counts.where(col("n_train") < float(self.masses[-1])).select(
                "word", "n_rows"
            )
        )
        joined = salted_join(
            occurrences,
            self.counts.select("word", "n_train"),
            "word",
            row_id="row",
            hot=hot_keys,
        )
        return joined.groupBy("row").agg(
            F.sum(
                log10(
                    (col("n_train") + PSEUDO_COUNT) / float(self.masses[_RARE_SYMBOL])
                )
            ).alias("spelling"),
            count_if(col("n_train") == 0).alias("n_unseen"),
        )


def train(
    encoded: DataFrame, unigram: np.ndarray, n_states: int, n_iterations: int
) -> HiddenMarkov:
    """Run Baum-Welch on all ``symbols``. Each iteration computes expected counts per partition, then sums them."""
    shape = HiddenMarkov.zeros(n_states, len(unigram)).table.shape
    model = _aggregate_counts(encoded, _add_seed_counts, shape).normalised(unigram)
    model.transitions[:] = _SEED_STAYS * np.eye(n_states) + (1 - _SEED_STAYS) / n_states
    for _ in range(n_iterations):
        model = _aggregate_counts(encoded, model.add_expected_counts, shape).normalised(
            unigram
        )
    return model


def _aggregate_counts(
    encoded: DataFrame, count: Callable[[RaggedArray, HiddenMarkov], None], shape: tuple
) -> HiddenMarkov:
    """Sum the per-partition count tables by block on the executors, and collect only the totals to the driver."""
    schema = "first_row long, counts binary"
    blocks = map_texts(
        encoded.select("symbols"), partial(_count_partition, count, shape), schema
    )
    totals = np.zeros(shape)
    for first_row, counts in map_texts(
        blocks.repartition("first_row"), _sum_blocks, schema
    ).collect():
        totals[first_row : first_row + _BLOCK_ROWS] = np.frombuffer(counts).reshape(
            -1, shape[1]
        )
    return HiddenMarkov(totals)


def _count_partition(
    count: Callable[[RaggedArray, HiddenMarkov], None], shape: tuple, batches: Batches
) -> Batches:
    counts = HiddenMarkov(np.zeros(shape))
    for batch in slice_batches(batches, "symbols", _TRAINING_BYTES):
        count(RaggedArray.of(batch["symbols"], "<u4"), counts)
    blocks = {
        start: counts.table[start : start + _BLOCK_ROWS]
        for start in range(0, shape[0], _BLOCK_ROWS)
    }
    yield _as_batch(
        {start: block.astype("<f4") for start, block in blocks.items() if block.any()}
    )


def _sum_blocks(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for first_row, counts in zip(
            batch["first_row"].to_pylist(), RaggedArray.of(batch["counts"], "<f4")
        ):
            totals[first_row] = totals.get(first_row, 0) + counts.astype(float)
    yield _as_batch(totals)


def _as_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
    return pa.record_batch(
        {"first_row": pa.array(list(blocks), pa.int64()), "counts": counts}
    )


def _add_seed_counts(texts: RaggedArray, counts: HiddenMarkov) -> None:
    """Seed the emission counts, breaking symmetry by assigning each short phrase a state by its most frequent word."""
    phrases = texts.cut(_SEED_PHRASE)
    n_symbols = len(counts.emissions)
    pair_keys, pair_counts = np.unique(
        phrases.owners() * n_symbols + phrases.values, return_counts=True
    )
    phrase_ids, symbols = np.divmod(pair_keys, n_symbols)
    mode_keys = np.zeros(len(phrases), np.int64)
    np.maximum.at(
        mode_keys,
        phrase_ids,
        pair_counts * (symbols != _RARE_SYMBOL) * n_symbols + symbols,
    )
    np.add.at(
        counts.emissions,
        (symbols, mode_keys[phrase_ids] % n_symbols % counts.n_states),
        pair_counts.astype(float),
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = WordOffsets.of(texts).hashes().ending_in(_END_WORD)
    return RaggedArray(words.values.view(np.int64), words.bounds)


def _count_words(batches: Batches) -> Batches:
    slices = slice_batches(batches, "text")
    for first_slice in slices:
        words, train_words = [], []
        for batch in chain([first_slice], islice(slices, _TALLIED_SLICES - 1)):
            tokens = _tokenize(batch["text"])
            words.append(tokens.values)
            train_words.append(
                tokens.values[
                    ~np.repeat(
                        batch["held_out"].to_numpy(zero_copy_only=False), tokens.lengths
                    )
                ]
            )
        unique_words, n_rows = np.unique(np.concatenate(words), return_counts=True)
        n_train = np.diff(
            np.searchsorted(
                np.sort(np.concatenate(train_words)), unique_words, "right"
            ),
            prepend=0,
        )
        yield pa.record_batch(
            {"word": unique_words, "n_train": n_train, "n_rows": n_rows}
        )


def _encode_batches(common_words: np.ndarray, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        tokens = _tokenize(batch["text"])
        symbols = (
            pc.index_in(tokens.values, pa.array(common_words, pa.int64()))
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "symbols": RaggedArray(
                    symbols.astype("<u4"), tokens.bounds
                ).to_binary(),
                "rare_words": tokens.where(symbols == _RARE_SYMBOL).to_list(),
            }
        )


def _score_batches(
    model: HiddenMarkov, log10_unigram: np.ndarray, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "symbols", _SCORING_BYTES):
        texts = RaggedArray.of(batch["symbols"], "<u4")
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("row", "doc_id", "held_out")},
                "n_tokens": texts.lengths,
                "base_score": np.add.reduceat(
                    log10_unigram[texts.values], texts.bounds[:-1]
                ),
                "score": model.log10_likelihoods(texts),
            }
        )
