"""Test the corpus queries against their reference SQL, and the pipeline on a corpus with known bad records."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from bidsift.llm import queries
from bidsift.session import materialize
from tests.compare import Expected, to_multiset
from tests.llm.corpora import make_documents, apply_random_edits, generate_prose


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    expected = Expected(sample_dir)
    for table in ("documents", "pages"):
        expected.database.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    expected.check(query.__name__, query(spark, sample_dir))


def write_labels(spark, data_dir, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_stage_drops_only_targeted_rows_and_preserves_the_rest(
    either_plan, tmp_path
):
    rng = random.Random(1)
    clean = [
        (doc_id, generate_prose(rng, rng.randint(150, 300))) for doc_id in range(60)
    ]
    clean += [
        (65, generate_prose(rng, 150_000)),
        (None, generate_prose(rng, 200)),
        (1, generate_prose(rng, 200)),
    ]
    null_text_rows = [(doc_id, None) for doc_id in range(70, 80)]
    low_quality = [
        (100 + i, generate_prose(rng, 100).upper().replace(" ", "!! "))
        for i in range(20)
    ]
    duplicates = [
        clean[0],
        clean[-2],
        (200, clean[2][1].replace(" ", "\t", 3)),
        *null_text_rows[1:],
    ]
    near_duplicates = [
        (300 + i, apply_random_edits(rng, clean[3][1], 1) + " more") for i in range(5)
    ]
    write_labels(
        either_plan,
        tmp_path,
        [
            (row[0], int(row not in low_quality))
            for row in (*clean[:40], *null_text_rows, *low_quality[:12])
        ],
    )

    remaining = Counter(
        [*clean, null_text_rows[0], *low_quality, *duplicates, *near_duplicates]
    )
    docs = input_docs = make_documents(either_plan, list(remaining.elements()))
    for (name, stage), dropped_rows in zip(
        corpus_pipeline.STAGES, [low_quality, duplicates, near_duplicates]
    ):
        docs = materialize(stage(either_plan, docs, str(tmp_path)), name)
        remaining -= Counter(dropped_rows)
        assert to_multiset(docs.select("doc_id", "text")) == remaining
        assert docs.dtypes == input_docs.dtypes
    assert docs.exceptAll(input_docs).isEmpty()
    pieces = corpus_pipeline.STAGES[-1][1](either_plan, docs, str(tmp_path))
    assert to_multiset(pieces.where("start = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
