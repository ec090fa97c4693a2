"""Test the queries with production settings on a realistic corpus against pure-Python and library references."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bidsift.llm import queries
from bidsift.llm.word_cache import read_vocabulary
from tests.llm.corpora import split_words


def column(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=[key_col, value_col])
            .to_pydict()
            .values()
        )
    )


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in column(sample_dir, "documents", "doc_id", "text").items()
    }


def test_language_model_beats_unigram_baseline_on_held_out_fold_one(
    spark, sample_dir, texts
):
    tokens = {doc_id: [*split_words(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token
        for doc_id in texts
        if assign_fold(doc_id) != 1
        for token in tokens[doc_id]
    )
    n_train_tokens = counts.total()
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        doc_tokens = tokens[row.doc_id]
        base_score = sum(
            math.log10(
                (counts[token] + 0.5) / (n_train_tokens + 0.5 * (len(counts) + 1))
            )
            for token in doc_tokens
        )
        n_in_vocab = sum(token in counts for token in doc_tokens)
        assert row[1:6] == pytest.approx(
            (
                assign_fold(row.doc_id) == 1,
                len(doc_tokens),
                n_in_vocab,
                n_train_tokens,
                base_score,
            )
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_classifier_is_accurate_on_held_out_fold_zero(spark, sample_dir, texts):
    labels = column(sample_dir, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id) == 0 for doc_id in texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search(r"<article.*</article>", html, re.S)[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", text)).split())
                    for text in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article_text(html)
        for page_id, html in column(sample_dir, "pages", "page_id", "html").items()
    }
    assert {
        row.page_id: row.text for row in queries.main_texts(spark, sample_dir).collect()
    } == expected


def test_packed_pieces_are_contiguous_with_valid_checksums(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    n_packed, n_packed_by_doc = 0, Counter()
    for piece in (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (
            divmod(n_packed, 2048) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= 2048
        )
        assert (piece.start, piece.doc_tokens) == (
            n_packed_by_doc[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length].tobytes()
        )
        n_packed += piece.length
        n_packed_by_doc[piece.doc_id] += piece.length
    assert n_packed_by_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in zip(texts, counts)
    ]
    assert sorted(
        row[:4] for row in queries.token_counts(spark, sample_dir).collect()
    ) == sorted(expected)


def test_piece_ids_match_sentencepiece(spark, sample_dir, texts):
    reference = SentencePieceProcessor(
        model_proto=read_vocabulary("piece_bpe_32k.model")
    )
    actual = {
        row.doc_id: (row.ids, row.parity)
        for row in queries.piece_encodings(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: (reference.encode(text), True) for doc_id, text in texts.items()
    }
