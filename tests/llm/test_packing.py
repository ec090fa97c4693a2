"""Test deficit round-robin scheduling against a sequential reference, and packed sequences against the tokenizer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from bidsift.llm.packing import assemble_sequences, pack_documents
from bidsift.llm.piece_model import PieceModel
from bidsift.llm.queries import PACKING_TOKENIZER, PIECE_MODEL
from bidsift.llm.round_robin import FIXED_POINT_ONE, Fork, plan_phases, turns
from bidsift.llm.word_cache import read_vocabulary
from tests.compare import to_multiset
from tests.llm.corpora import (
    make_documents,
    generate_prose,
    generate_tokenizer_edge_cases,
    with_edge_case_rows,
)


def sequential_schedule(phases):
    """Simulate the schedule round by round, carrying only the deficits between the windows of a phase."""
    schedule, served = defaultdict(list), Counter()
    for phase in phases:
        deficits = list(phase.deficits)
        for window in range(phase.first_window, phase.first_window + phase.n_windows):
            offset = 0
            for queue, share in enumerate(phase.shares):
                n_tokens, deficits[queue] = divmod(
                    deficits[queue] + (phase.room - offset) * share, FIXED_POINT_ONE
                )
                schedule[queue] += [(served[queue], window, offset, n_tokens)] * (
                    n_tokens > 0
                )
                served[queue] += n_tokens
                offset += n_tokens
    return schedule


@pytest.mark.parametrize("seed", range(25))
def test_any_queue_range_matches_sequential_schedule(seed):
    rng = random.Random(seed)
    totals = [rng.choice([0, 1, 7, 300, 5_000]) for _ in range(rng.randint(1, 8))]
    weights = [rng.choice([0, 0.001, 0.2, 1]) for _ in totals]
    window_size = rng.choice([1, 5, 64])
    phases = plan_phases(totals, weights, window_size)
    expected = sequential_schedule(phases)
    tokens_per_window = Counter()
    assert len(phases) <= 2 * len(totals)
    for queue, total in enumerate(totals):
        assert sum(turn[3] for turn in expected[queue]) == total
        for _, window, _, n_tokens in expected[queue]:
            tokens_per_window[window] += n_tokens
        for start, stop in [
            sorted(rng.sample(range(total + 1), 2)) for _ in range(20 * bool(total))
        ]:
            overlapping = [
                turn[:3]
                for turn in expected[queue]
                if turn[0] < stop and turn[0] + turn[3] > start
            ]
            assert list(map(tuple, turns(phases, queue, start, stop).T)) == overlapping
    assert all(
        tokens_per_window[window] == window_size
        for window in range(len(tokens_per_window) - 1)
    )


def test_schedule_supports_random_access_into_thirty_trillion_tokens():
    totals = [2 * 10**13, 10**13, 12_345]
    phases = plan_phases(totals, totals, 2048)
    positions, windows, _ = turns(phases, 1, 9 * 10**12, 9 * 10**12 + 100_000)
    assert set(np.diff(positions)) <= {682, 683}
    assert windows[0] == pytest.approx(0.9 * sum(totals) / 2048)


def test_edge_case_tokens_are_packed_exactly_once_into_full_sequences(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_buffer(read_vocabulary(PACKING_TOKENIZER))
    rows = with_edge_case_rows(
        [*generate_tokenizer_edge_cases(rng, 400), generate_prose(rng, 30_000)]
    )
    sources = [rng.choice(["a", "a", "b", "c", "d", "", None]) for _ in rows]
    docs = make_documents(spark, rows, sources)
    mixture = {"b": 0.4, "absent": 0.1}
    pieces = pack_documents(
        docs, PACKING_TOKENIZER, end_id=1, window=100, mixture=mixture
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces).collect()
    }
    assert {
        len(sequences[sequence_id]) for sequence_id in range(len(sequences) - 1)
    } == {100}

    actual = Counter(
        (piece.doc_id, piece.source, piece.doc_tokens, piece.start + position, token)
        for piece in pieces.collect()
        for position, token in enumerate(
            sequences[piece.sequence_id][piece.offset :][: piece.length].tolist()
        )
    )
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    assert actual == Counter(
        (doc_id, source, len(ids), *token)
        for (doc_id, _), source, ids in zip(rows, sources, encoded)
        for token in enumerate(ids)
    )
    full_text_pieces = pack_documents(
        docs.repartition(5), PACKING_TOKENIZER, 1, 100, mixture, word_by_word=False
    )
    assert to_multiset(full_text_pieces) == to_multiset(pieces)


@pytest.mark.parametrize("mixture", [None, {"books": 0.5}])
def test_windows_follow_mixture_until_a_source_is_exhausted(spark, mixture):
    rng = random.Random(2)
    sources = rng.choices(["web", "code", "books"], [6, 3, 1], k=600)
    docs = make_documents(
        spark,
        [(doc_id, generate_prose(rng, rng.randint(1, 200))) for doc_id in range(600)],
        sources,
    )
    windows, totals = defaultdict(Counter), Counter()
    for piece in pack_documents(
        docs, PACKING_TOKENIZER, 1, window=256, mixture=mixture
    ).collect():
        windows[piece.sequence_id][piece.source] += piece.length
        totals[piece.source] += piece.length
    weight_per_token = (
        0.5 / (totals["web"] + totals["code"]) if mixture else 1 / totals.total()
    )
    targets = {
        source: 256 * (mixture or {}).get(source, weight_per_token * total)
        for source, total in totals.items()
    }
    cumulative = Counter()
    for window in range(int(totals["books"] / targets["books"]) - 1):
        cumulative += windows[window]
        assert cumulative == pytest.approx(
            {source: (window + 1) * target for source, target in targets.items()},
            abs=1.5,
        )


@pytest.mark.parametrize(
    ("first_tokens", "all_tokens"), [(1, 2), (1, 9), (8, 9), (13, 40)]
)
def test_fork_assignment_matches_deficit_counter(first_tokens, all_tokens):
    deficit = all_tokens // 2
    slots_by_branch = {True: [], False: []}
    for slot in range(all_tokens):
        is_first, deficit = divmod(deficit + first_tokens, all_tokens)
        slots_by_branch[bool(is_first)].append(slot)
    for is_first, slots in slots_by_branch.items():
        fork = Fork(first_tokens, all_tokens, is_first)
        assert [
            fork.place(position) for position in range(fork.served(all_tokens))
        ] == slots
        assert [fork.served(slot) for slot in slots] == list(range(len(slots)))


def test_many_sources_stay_near_cumulative_targets(spark):
    rng = random.Random(3)
    sources = [*(f"s{i % 100}" for i in range(500)), None, "tiny"]
    rows = [
        (doc_id, generate_prose(rng, 3 if source == "tiny" else 60))
        for doc_id, source in enumerate(sources)
    ]
    pieces = (
        pack_documents(make_documents(spark, rows, sources), PACKING_TOKENIZER, 1)
        .drop("ids")
        .toPandas()
        .fillna("null")
    )
    cumulative = (
        pieces.pivot_table("length", "sequence_id", "source", "sum", 0)
        .cumsum()
        .to_numpy()
    )
    targets = (
        cumulative.sum(axis=1, keepdims=True) * cumulative[-1] / cumulative[-1].sum()
    )
    assert cumulative.shape[1] == 102 and len(cumulative) > 30
    assert np.abs(cumulative - targets).max() < 2


def test_null_ids_and_duplicate_rows_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None, f"{i:04d}") for i in range(2_000)] + [(7, "same")] * 4_000
    pieces = pack_documents(
        make_documents(session, rows), PACKING_TOKENIZER, 1, window=64
    ).drop("ids")
    actual = (
        pieces.withColumn("task", spark_partition_id())
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert (
        actual.sequence_id * 64 + actual.offset
        == actual.length.cumsum() - actual.length
    ).all()
    assert (actual.start == 0).sum() == len(rows)
    assert actual.task.value_counts(normalize=True).max() < 0.3


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_documents(spark, []), PACKING_TOKENIZER, 1).collect() == []
    )


def test_rejects_invalid_settings(spark, tmp_path):
    PieceModel.parse(read_vocabulary(PIECE_MODEL)).tokenizer().save(
        str(tmp_path / "marked.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        pack_documents(make_documents(spark, []), str(tmp_path / "marked.json"), 1)
    with pytest.raises(ValueError, match="mixture"):
        pack_documents(
            make_documents(spark, []),
            PACKING_TOKENIZER,
            1,
            mixture={"a": 0.7, "b": 0.7},
        )
