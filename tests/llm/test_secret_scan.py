"""Tests for secret scanning. All credentials are synthetic and grant no access."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest

from bidsift.llm.automata import Automaton
from bidsift.llm.queries import secret_spans
from bidsift.llm.secret_scan import (
    INFERRED,
    MASK,
    SecretFormats,
    find_secrets,
    learn_formats,
    redact_secrets,
)
from tests.compare import to_multiset
from tests.llm.corpora import make_documents, generate_prose, with_edge_case_rows

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
BASE62 = string.ascii_letters + string.digits
FORMATS = [
    ("demo_", BASE62, 30),
    ("TEST-", string.ascii_uppercase + "234567", 20),
    ("", "0123456789ABCDEF", 24),
]


def generate_token(rng, prefix, alphabet, length) -> str:
    return prefix + "".join(rng.choices(alphabet, k=length))


def generate_non_secret(rng) -> str:
    words = generate_prose(rng, 6, "ba de ki lo mu na".split()).split()
    return rng.choice(
        [
            generate_token(rng, "", string.digits, rng.choice([16, 24])),
            f"{'-'.join(words)}-{rng.randint(1990, 2030)}",
            words[0] + "".join(map(str.capitalize, words)),
            f"example.org/{words[0]}/{rng.randint(1, 999)}/{words[1]}.html",
        ]
    )


def reference_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(sum(span[2] == rule[0] for span in spans) for rule in RULES),
        sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def collect_rule_based_results(result_df) -> Counter:
    def drop_inferred_spans(spans):
        return ",".join(
            span for span in spans.split(",") if not span.startswith(INFERRED)
        )

    return Counter(
        (*row[:5], drop_inferred_spans(row.spans)) for row in result_df.collect()
    )


def test_rule_based_scan_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "=",
        ":",
        " ",
        "\t",
        '"',
        "'",
        "AKIA",
        "AKIAMADEUP",
        "ABCD12",
        "abcdef",
        "0123456789abcdef",
        "f" * 31,
        "é🙂",
        "x.",
        "secret=",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4_000)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            "token" + " " * 100_000,
            "a1" * 300_000,
            generate_prose(rng, 200_000) + " token='abcdefgh'",
        ]
    )
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter((doc_id, *reference_scan(text)) for doc_id, text in rows)
    assert all(sum(row[col_index] for row in expected) > 5 for col_index in (1, 2, 3))
    assert collect_rule_based_results(secret_spans(spark, str(tmp_path))) == expected


def test_assignment_span_includes_keyword_but_only_value_is_masked(spark, tmp_path):
    docs = make_documents(
        spark, [(1, f"é🙂 Token = '{'ab12' * 8}'"), (2, "password=short")]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = {1: "assign:3:44,hex:12:44", 2: ""}
    actual = (
        secret_spans(spark, str(tmp_path))
        .select("doc_id", "spans", "base_sha256")
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, spans, sha256(spans.encode()).hexdigest())
        for doc_id, spans in expected_spans.items()
    ]
    assert (
        redact_secrets(docs, learn_formats(docs)).where("doc_id = 1").first().text
        == f"é🙂 Token = '{MASK}'"
    )


def test_secret_spans_has_no_false_positives_on_sample_documents(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = secret_spans(spark, sample_dir)
    assert collect_rule_based_results(result_df) == Counter(
        (doc_id, *reference_scan(text)) for doc_id, text in rows
    )
    assert result_df.where("n_inferred > 0").isEmpty()


def test_formats_learned_from_assignments_detect_unlabelled_secrets(spark):
    rng = random.Random(4)
    labelled = [
        f"api_key = '{generate_token(rng, *rng.choice(FORMATS))}'" for _ in range(150)
    ]
    unlabelled = [generate_token(rng, *rng.choice(FORMATS)) for _ in range(300)]
    templates = ["é🙂 use {} here", "see https://example.org/hook/{}.", "key={}"]
    texts = [rng.choice(templates).format(secret) for secret in unlabelled]
    clean_texts = [
        f"{generate_prose(rng, 5)} {generate_non_secret(rng)}." for _ in range(3_000)
    ]
    docs = make_documents(spark, list(enumerate([*texts, *clean_texts, *labelled])))

    formats = learn_formats(docs)
    assert formats == learn_formats(docs.union(docs).repartition(7))
    secrets_by_doc = {
        row.doc_id: row.secrets for row in find_secrets(docs, formats).collect()
    }
    detected = [
        [text[span.start : span.end] for span in secrets_by_doc[i]]
        for i, text in enumerate(texts)
    ]
    assert sum(
        matches == [secret] for matches, secret in zip(detected, unlabelled)
    ) >= 0.97 * len(unlabelled)
    assert not any(secrets_by_doc[len(texts) + i] for i in range(len(clean_texts)))


def test_learns_format_from_known_secrets_when_corpus_is_unlabelled(spark):
    rng = random.Random(5)
    known_secrets = [("demo", generate_token(rng, *FORMATS[0])) for _ in range(12)] + [
        ("demo", None),
        (None, "x"),
        ("odd", "ü ü"),
    ]
    rows = [
        (1, generate_token(rng, *FORMATS[0])),
        (2, generate_token(rng, "", BASE62, 35)),
    ]
    docs = make_documents(
        spark, [*rows, *((3, generate_non_secret(rng)) for _ in range(200))]
    )
    formats = learn_formats(
        docs, spark.createDataFrame(known_secrets, "kind string, secret string")
    )
    assert list(formats.kinds) == ["demo"]
    detected_df = (
        find_secrets(docs, formats).selectExpr("doc_id", "inline(secrets)").drop("bits")
    )
    assert detected_df.collect() == [(1, INFERRED, 0, 35, "demo")]


def test_persisted_formats_detect_secrets_in_unlabelled_corpus(spark, tmp_path):
    rng = random.Random(8)
    texts = [
        *(f"token={generate_token(rng, *FORMATS[0])}" for _ in range(60)),
        *(generate_non_secret(rng) for _ in range(100)),
    ]
    formats = learn_formats(make_documents(spark, list(enumerate(texts))))
    formats.to_table(spark).write.parquet(str(tmp_path / "formats"))
    stored_df = spark.read.parquet(str(tmp_path / "formats"))
    restored = SecretFormats.from_table(stored_df)
    new_rows = [(1, generate_token(rng, *FORMATS[0])), (2, generate_non_secret(rng))]
    assert restored == formats
    detected_df = (
        find_secrets(make_documents(spark, new_rows), restored)
        .selectExpr("doc_id", "inline(secrets)")
        .drop("bits")
    )
    assert detected_df.collect() == [(1, INFERRED, 0, 35, "assign")]
    for invalid_df in (stored_df.limit(0), stored_df.union(stored_df)):
        with pytest.raises(ValueError, match="one automaton"):
            SecretFormats.from_table(invalid_df)


def test_redaction_masks_only_detected_spans_and_preserves_rows_and_columns(spark):
    rng = random.Random(7)
    labelled = [
        f"é🙂 token={generate_token(rng, *FORMATS[0])} and more" for _ in range(60)
    ]
    overlapping = [
        f"secret=X{'ab12' * 10}Y z",
        f"AKIA{'MADEUP' * 3}{'ab12' * 8}",
        generate_token(rng, *FORMATS[0]),
    ]
    rows = with_edge_case_rows(
        [*labelled, *overlapping, f"{generate_prose(rng, 200_000)} password: abcdefgh"]
    )
    docs = make_documents(spark, rows)
    formats = learn_formats(docs)
    expected_by_text = {}
    for row_index, secrets in find_secrets(
        make_documents(spark, list(enumerate(row[1] for row in rows))), formats
    ).collect():
        text, masked_offsets = rows[row_index][1], {
            offset for secret in secrets for offset in range(secret.start, secret.end)
        }
        runs = groupby(enumerate(text or ""), lambda entry: entry[0] in masked_offsets)
        expected_by_text[text] = text and "".join(
            MASK if is_masked else "".join(dict(run).values())
            for is_masked, run in runs
        )
    assert [expected_by_text[text] for text in overlapping] == [
        f"secret={MASK} z",
        MASK,
        MASK,
    ]

    redacted_df = redact_secrets(docs, formats)
    assert to_multiset(redacted_df) == to_multiset(
        make_documents(
            spark, [(doc_id, expected_by_text[text]) for doc_id, text in rows]
        )
    )
    assert find_secrets(redacted_df, formats).where("size(secrets) > 0").isEmpty()
    assert [
        row.text
        for row in redact_secrets(make_documents(spark, [(1, None)]), formats).collect()
    ] == [None]
    assert redact_secrets(make_documents(spark, []), formats).collect() == []


def test_empty_input_yields_no_formats_or_secrets(spark):
    formats = learn_formats(make_documents(spark, []))
    assert (
        formats.kinds,
        find_secrets(make_documents(spark, []), formats).collect(),
    ) == ({}, [])


def test_automaton_infers_state_chain_for_prefix_and_loop_for_random_body():
    rng = random.Random(6)
    automaton = Automaton.infer(
        [generate_token(rng, "key_", "0123456789abcdef", 32) for _ in range(500)]
    )
    assert len(automaton.moves) == 5
    for transitions in automaton.moves:
        assert sum(2**-cost for cost, _ in transitions.values()) == pytest.approx(1)
    unseen_token = generate_token(rng, "key_", "0123456789abcdef", 32)
    assert automaton.bits(unseen_token) == pytest.approx(32 * 4 + 6.5, abs=1.5)
    assert automaton.bits("kex" + unseen_token[3:]) > automaton.bits(unseen_token) + 10
