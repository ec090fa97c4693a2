"""Detect credentials in text using three fixed regexes and formats learned from labelled credentials.

Regex matches serve as labelled examples, along with any the caller provides. One automaton is inferred per credential
kind, plus one for the corpus's non-secret tokens. If a key is assigned to ``token`` in a few documents, other keys of
the same format can then be detected even without a keyword.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from heapq import nsmallest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, translate

from bidsift.llm.automata import ALPHABET, Automaton
from bidsift.llm.batches import map_texts, slice_batches
from bidsift.llm.corpus import select_texts
from bidsift.operators.ranking import top_n_per_group
from bidsift.session import Batches, map_groups, materialize

# Maps each kind to (regex, minimum secret length). The regex's capture group is the secret.
BASE_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
INFERRED = "inferred"
MASK = "<redacted>"
MAX_KINDS = 256
_MAX_EXAMPLE_LENGTH = 256
_NON_SECRET_KIND = ""
_NON_SECRET_THRESHOLD_BITS = -8
_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in BASE_RULES.items()
}
# Candidates are long tokens, plus their parts when split on path, sentence and assignment delimiters.
_TOKEN = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9+/_=-]")
_TOKEN_PART = re.compile(r"[A-Za-z0-9+_-]{12,}")
_DIGIT_OR_MIXED_CASE = re.compile(r"[0-9]|[a-z][A-Z]")
_SECRET_FIELDS = {
    "kind": "string",
    "start": "int64",
    "end": "int64",
    "format": "string",
    "bits": "double",
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    match_start: int


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per credential kind, plus one for non-secret tokens."""

    kinds: Mapping[str, Automaton]
    ordinary: Automaton

    @classmethod
    def from_table(cls, table: DataFrame) -> SecretFormats:
        """Load formats serialized by ``to_table``. Raises ``ValueError`` unless the table holds exactly one model."""
        rows = table.select("kind", "automaton").take(MAX_KINDS + 2)
        automata = {
            kind: Automaton.from_json(automaton)
            for kind, automaton in rows
            if kind is not None and automaton
        }
        if (
            _NON_SECRET_KIND not in automata
            or not len(rows) == len(automata) <= MAX_KINDS + 1
        ):
            raise ValueError(
                "the table needs one automaton for ordinary tokens and one for each kind of credential"
            )
        non_secret_automaton = automata.pop(_NON_SECRET_KIND)
        return cls(automata, non_secret_automaton)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per automaton, so other corpora can be scanned later without retraining.

        An automaton fitted on few examples leaks information about them, so keep the table as private as the corpus.
        """
        automata = {**self.kinds, _NON_SECRET_KIND: self.ordinary}
        serialized = [automaton.to_json() for automaton in automata.values()]
        return spark.createDataFrame(
            pa.table({"kind": list(automata), "automaton": serialized})
        )

    def judge(self, token: str) -> tuple[str | None, float | None]:
        """Return the most likely kind whose length range covers the token, and its log-likelihood ratio in bits.

        The ratio is against the better of two baselines: the non-secret model and uniformly random characters.
        Returns ``(None, None)`` if no kind covers the token's length.
        """
        eligible_kinds = (
            kind
            for kind, model in self.kinds.items()
            if model.shortest <= len(token) <= model.longest
        )
        bits, kind = min(
            ((self.kinds[kind].bits(token), kind) for kind in eligible_kinds),
            default=(None, None),
        )
        if kind is None:
            return None, None
        return (
            kind,
            min(self.ordinary.bits(token), len(token) * math.log2(len(ALPHABET)))
            - bits,
        )


def learn_formats(
    docs: DataFrame, credentials: DataFrame | None = None, max_examples: int = 2000
) -> SecretFormats:
    """Infer secret formats from ``BASE_RULES`` matches and optional labelled ``credentials`` (``kind``, ``secret``).

    All documents are scanned. Each automaton is fitted in its own task on the ``max_examples`` distinct strings of its
    kind with the smallest CRC-32, so row order and duplicates do not affect the result. Examples are ignored if they
    are null, have no kind, exceed 256 characters or contain characters outside ``ALPHABET``.
    With no examples, no formats are learned. Raises ``ValueError`` for more than ``MAX_KINDS`` kinds.
    """
    examples = map_texts(
        select_texts(docs).select("text"),
        partial(_extract_examples, max_examples),
        "kind string, secret string",
    )
    if credentials is not None:
        labelled = credentials.select(
            col("kind").cast("string"), col("secret").cast("string")
        )
        is_valid = length("secret").between(1, _MAX_EXAMPLE_LENGTH) & (
            translate("secret", ALPHABET, "") == ""
        )
        examples = examples.union(
            labelled.where(is_valid & (col("kind") != _NON_SECRET_KIND))
        )
    sample = top_n_per_group(
        examples.distinct(), ["kind"], [crc32("secret"), "secret"], max_examples
    )
    sample = materialize(sample, "credential-examples")

    def fit_automata(
        df: DataFrame, suspects: SecretFormats | None
    ) -> dict[str, Automaton]:
        fitted = map_groups(
            df.groupBy("kind"),
            partial(_fit_automaton, suspects),
            "kind string, automaton string",
        )
        return {
            kind: Automaton.from_json(automaton)
            for kind, automaton in fitted.take(MAX_KINDS + 2)
        }

    automata = fit_automata(sample, None)
    initial_formats = SecretFormats(
        automata, automata.pop(_NON_SECRET_KIND, Automaton.infer([]))
    )
    if len(automata) > MAX_KINDS:
        raise ValueError(f"there are more than {MAX_KINDS} kinds of credentials")
    # Unlabelled tokens include secrets the rules missed. Refit without them so their format doesn't look non-secret.
    refitted = fit_automata(
        sample.where(col("kind") == _NON_SECRET_KIND), initial_formats
    )
    return SecretFormats(
        automata, refitted.get(_NON_SECRET_KIND, initial_formats.ordinary)
    )


def find_secrets(
    docs: DataFrame,
    formats: SecretFormats,
    min_bits: float = 12,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each input row's ``doc_id`` and its ``secrets``, sorted by ``start`` and then by ``BASE_RULES`` order.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the ``format`` and ``bits``
    from ``SecretFormats.judge``. Every rule match is reported. In addition, every token of 12 or more characters
    that is not a plain word is scored, and reported as ``inferred`` if it reaches ``min_bits``.
    An assignment's span covers its value, or starts at the keyword with ``whole_matches``. Only the value is scored.

    Null or empty text has no secrets, and a very long text is scanned in full by a single task. Rows are independent
    and there is no shuffle, so ids may be null or duplicated. Empty input gives an empty result.
    """
    schema = "doc_id long, secrets array<struct<kind string, start long, end long, format string, bits double>>"
    return map_texts(
        select_texts(docs), partial(_scan, formats, min_bits, whole_matches), schema
    )


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, min_bits: float = 12, mask: str = MASK
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` reports in ``text`` with ``mask``, keeping all rows and columns.

    Overlapping or adjacent secrets share one mask. Texts without secrets, including null and empty ones, are unchanged,
    and a very long text is scanned in full by a single task. There is no shuffle, so ids are not used and duplicate
    rows are preserved. Empty input gives an empty result.
    """
    return map_texts(
        docs, partial(_redact_batches, formats, min_bits, mask), docs.schema.toDDL()
    )


def find_base_spans(text: str) -> list[Span]:
    matches = (
        (kind, match)
        for kind, pattern in _PATTERNS.items()
        for match in pattern.finditer(text)
    )
    spans = (Span(kind, *match.span(1), match.start()) for kind, match in matches)
    return [span for span in spans if span.end - span.start >= BASE_RULES[span.kind][1]]


def _find_candidates(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Yield candidates that do not overlap any of ``spans``, with each token before its parts."""
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    for token in _TOKEN.finditer(text):
        if _DIGIT_OR_MIXED_CASE.search(token[0]):
            parts = (
                part
                for part in _TOKEN_PART.finditer(text, *token.span())
                if part.span() != token.span()
            )
            for candidate in (token, *parts):
                if (
                    _DIGIT_OR_MIXED_CASE.search(candidate[0])
                    and covered.find(1, *candidate.span()) < 0
                ):
                    yield candidate


def _prefilter_texts(texts: pa.Array) -> Iterable[tuple[int, str]]:
    """Return (index, text) for texts that may have a match or candidate. Arrow rejects the rest far more cheaply."""
    prefilter_pattern = "|".join(
        [_DIGIT_OR_MIXED_CASE.pattern, *(pattern for pattern, _ in BASE_RULES.values())]
    )
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, prefilter_pattern).to_numpy(
            zero_copy_only=False
        )
    )
    return zip(row_indices.tolist(), texts.take(row_indices).to_pylist())


def _extract_examples(max_examples: int, batches: Batches) -> Batches:
    examples_by_kind: dict[str, set[str]] = defaultdict(set)
    for batch in slice_batches(batches, "text"):
        for _, text in _prefilter_texts(batch["text"]):
            spans = find_base_spans(text)
            for kind, start, end, *_ in (
                *spans,
                *(
                    (_NON_SECRET_KIND, *token.span())
                    for token in _find_candidates(text, spans)
                ),
            ):
                if end - start <= _MAX_EXAMPLE_LENGTH:
                    examples_by_kind[kind].add(text[start:end])
        for kind, tokens in examples_by_kind.items():
            examples_by_kind[kind] = set(
                nsmallest(
                    max_examples,
                    tokens,
                    key=lambda token: (zlib.crc32(token.encode()), token),
                )
            )
    for kind, tokens in examples_by_kind.items():
        yield pa.record_batch(
            {
                "kind": pa.repeat(kind, len(tokens)),
                "secret": pa.array(sorted(tokens), pa.string()),
            }
        )


def _fit_automaton(suspects: SecretFormats | None, examples: pa.Table) -> pa.Table:
    tokens = examples["secret"].to_pylist()
    if suspects:
        scored_tokens = zip(tokens, map(suspects.judge, tokens))
        tokens = [
            token
            for token, (kind, bits) in scored_tokens
            if not kind or bits <= _NON_SECRET_THRESHOLD_BITS
        ]
    return pa.table(
        {"kind": examples["kind"][:1], "automaton": [Automaton.infer(tokens).to_json()]}
    )


def _scan_text(
    text: str, formats: SecretFormats, min_bits: float, whole_matches: bool = False
) -> list[tuple]:
    spans = find_base_spans(text)
    last_inferred_end = 0
    secrets = [
        (
            kind,
            match_start if whole_matches else start,
            end,
            *formats.judge(text[start:end]),
        )
        for kind, start, end, match_start in spans
    ]
    for candidate in _find_candidates(text, spans):
        kind, bits = formats.judge(candidate[0])
        if kind and bits >= min_bits and candidate.start() >= last_inferred_end:
            secrets.append((INFERRED, *candidate.span(), kind, bits))
            last_inferred_end = candidate.end()
    return sorted(secrets, key=lambda secret: secret[1])


def _scan(
    formats: SecretFormats, min_bits: float, whole_matches: bool, batches: Batches
) -> Batches:
    secrets_type = pa.list_(pa.struct(list(_SECRET_FIELDS.items())))
    for batch in slice_batches(batches, "text"):
        secrets_by_row = {
            row: _scan_text(text, formats, min_bits, whole_matches)
            for row, text in _prefilter_texts(batch["text"])
        }
        secrets = pa.array(
            [secrets_by_row.get(row, []) for row in range(len(batch))], secrets_type
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": secrets})


def _mask_secrets(text: str, secrets: list[tuple], mask: str) -> str:
    unmasked_segments, masked_until = [], 0
    for _, start, end, *_ in secrets:
        if start > masked_until or not unmasked_segments:
            unmasked_segments.append(text[masked_until:start])
        masked_until = max(masked_until, end)
    return mask.join([*unmasked_segments, text[masked_until:]])


def _redact_batches(
    formats: SecretFormats, min_bits: float, mask: str, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        column_index = batch.schema.get_field_index("text")
        for row, text in _prefilter_texts(batch["text"].fill_null("")):
            texts[row] = _mask_secrets(text, _scan_text(text, formats, min_bits), mask)
        yield batch.set_column(
            column_index, batch.field(column_index), pa.array(texts, batch["text"].type)
        )
