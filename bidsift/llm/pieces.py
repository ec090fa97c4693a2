"""Encode and decode a corpus with a SentencePiece model, using the ``tokenizers`` library as the backend."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from bidsift.llm.arrays import RaggedArray, chunk_row_ranges
from bidsift.llm.batches import SLICE_BYTES, map_texts, slice_batches
from bidsift.llm.corpus import select_texts
from bidsift.llm.piece_model import MARKER, PieceModel
from bidsift.llm.word_cache import (
    TOKENIZER_SLICE_BYTES,
    WordCache,
    cut_into_words,
    cache_per_worker,
    read_vocabulary,
    set_tokenizer_threads,
)
from bidsift.session import Batches

_SLICE_IDS = SLICE_BYTES // 4
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_pieces(docs: DataFrame, model_file: str, n_threads: int = 2) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``ids``, ``n_tokens`` and two validation flags.

    ``parity`` is true if the SentencePiece library produces the same ids for the full, unsplit text. ``round_trip`` is
    true if the ids decode to the original text; it is false if normalization changes the text or the text contains a
    literal ``▁``.

    Each task encodes its batches on ``n_threads`` threads; set ``spark.task.cpus`` to match. No BOS or EOS ids
    are added, and a null or empty text has no ids. Rows are processed independently with no shuffle, so document ids
    may be null or duplicated. Each text is loaded in full by one task, regardless of its length. Empty input produces
    an empty result.
    """
    schema = (
        "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    )
    return map_texts(
        select_texts(docs),
        partial(_encode_batches, _per_worker_codec(docs, model_file), n_threads),
        schema,
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null elements and control ids are skipped, out-of-vocabulary ids decode
    as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    ids = coalesce(array_compact("ids").cast("array<long>"), array())
    df = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    return map_texts(
        df,
        partial(_decode_batches, _per_worker_codec(encoded, model_file)),
        "doc_id long, text string",
    )


class PieceCodec:
    """Batch encoder and decoder that checks the converted tokenizer against the original SentencePiece model."""

    def __init__(self, serialized: bytes) -> None:
        model = PieceModel.parse(serialized)
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._splits_at_spaces = model.splits_at_spaces
        self._cache = WordCache(self._word_ids, "i4")
        self._surfaces = RaggedArray.of(
            pa.array([*map(model.surface, model.pieces), model.unknown_surface])
        )
        starts_with_marker = [piece.text.startswith(MARKER) for piece in model.pieces]
        self._loses_space = (
            np.array([*starts_with_marker, False]) & model.strips_first_marker
        )

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's token ids and whether they match the SentencePiece library's output."""
        prefixed = RaggedArray.of(pc.binary_replace_slice(texts, 0, 0, " "))
        split_mask = (prefixed.values == ord(" ")) & self._splits_at_spaces
        # Keep a text's trailing space with the preceding word, because an empty word would get no marker.
        split_mask[prefixed.bounds[1:] - 1] = False
        words, text_bounds = cut_into_words(prefixed, split_mask)
        ids = self._cache.results(words).joined(text_bounds)
        parity = (
            token_ids.tolist() == self._original.encode(text.as_py())
            for token_ids, text in zip(ids, texts)
        )
        return ids, np.fromiter(parity, bool)

    def decode(self, ids: RaggedArray) -> pa.Array:
        oov_id = len(self._surfaces) - 1
        piece_ids = np.where(
            (ids.values >= 0) & (ids.values < oov_id), ids.values, oov_id
        )
        piece_bytes = self._surfaces.take(piece_ids)
        texts = piece_bytes.joined(ids.bounds)
        first_ids = np.append(piece_ids, oov_id)[
            np.searchsorted(piece_bytes.bounds, texts.bounds[:-1], "right") - 1
        ]
        offsets = self._loses_space[first_ids].astype(int)
        return pa.array(
            [
                _decode_utf8(text[offset:].tobytes())
                for text, offset in zip(texts, offsets)
            ],
            pa.string(),
        )

    def _word_ids(self, prefixed_words: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            [word[1:] for word in prefixed_words], add_special_tokens=False
        )
        return RaggedArray.of_lists([encoding.ids for encoding in encodings], "i4")


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _per_worker_codec(rows: DataFrame, model_file: str) -> Callable[[], PieceCodec]:
    serialized = read_vocabulary(model_file)
    PieceModel.parse(serialized)
    return cache_per_worker(rows.sparkSession, serialized, PieceCodec)


def _encode_batches(
    codec: Callable[[], PieceCodec], n_threads: int, batches: Batches
) -> Batches:
    set_tokenizer_threads(n_threads)
    for batch in slice_batches(batches, "text", TOKENIZER_SLICE_BYTES):
        encoded, parity = codec().encode(batch["text"])
        for start, stop in chunk_row_ranges(encoded.bounds, _SLICE_IDS):
            ids = encoded.take(np.arange(start, stop))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][start:stop],
                    "ids": ids.to_list(),
                    "n_tokens": ids.lengths,
                    "parity": parity[start:stop],
                    "round_trip": pc.equal(
                        codec().decode(ids), batch["text"][start:stop]
                    ),
                }
            )


def _decode_batches(codec: Callable[[], PieceCodec], batches: Batches) -> Batches:
    for batch in batches:
        ids = RaggedArray.of_lengths(
            batch["ids"].flatten().to_numpy(), batch["ids"].value_lengths().to_numpy()
        )
        for start, stop in chunk_row_ranges(ids.bounds, _SLICE_IDS):
            texts = codec().decode(ids.take(np.arange(start, stop)))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][start:stop], "text": texts}
            )
