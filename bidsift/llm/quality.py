"""Document quality classifier that learns attention over all passages from document-level labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from bidsift.llm.arrays import RaggedArray
from bidsift.llm.attention import GatedAttention
from bidsift.llm.batches import map_texts, slice_batches
from bidsift.llm.corpus import or_empty, select_texts
from bidsift.llm.passages import N_FEATURES, passage_features
from bidsift.session import Batches, map_groups, materialize


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8192,
    max_passages: int = 1 << 17,
    n_steps: int = 800,
) -> GatedAttention:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Training uses a sample selected by id hash, capped at ``max_documents`` whole documents and ``max_passages`` total
    passages. These limits bound the broadcast size and the input to the single training task, which returns only the
    weights. Null ids and null labels are ignored, and multiple labels for one id are averaged.
    With no training examples, the model scores every document 0.5.
    """
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    texts = select_texts(docs)
    targets = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("label"))
        .dropna()
    )
    sampled = (
        targets.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    examples = texts.join(broadcast(sampled), "doc_id")
    bags = map_texts(
        examples,
        _build_bags,
        "doc_id long, label double, n_passages long, features binary",
    )
    bags = materialize(
        bags.withColumn("row", monotonically_increasing_id()), "training-bags"
    )

    selected_ids, passage_budget = [], max_passages
    for row_id, n_passages in (
        bags.orderBy(*sample_order, "n_passages")
        .select("row", "n_passages")
        .take(max_documents)
    ):
        if n_passages <= passage_budget:
            selected_ids.append(row_id)
            passage_budget -= n_passages
    if not selected_ids:
        return GatedAttention.untrained(np.zeros(N_FEATURES), np.ones(N_FEATURES))
    selected_df = docs.sparkSession.createDataFrame(pa.table({"row": selected_ids}))
    sample = bags.join(broadcast(selected_df), "row").groupBy()
    fitted = map_groups(
        sample,
        partial(_fit_sample, n_steps),
        "name string, shape array<long>, values array<double>",
    )
    arrays = {
        name: np.reshape(values, shape) for name, shape, values in fitted.collect()
    }
    return GatedAttention(arrays.pop("centre"), arrays.pop("spread"), arrays)


def score_quality(
    docs: DataFrame, model: GatedAttention, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns of each input row with a ``score`` from 0 to 1 that depends only on its text.

    Also adds ``n_passages``, ``key_passage`` (index of the highest-attention passage) and ``key_attention`` (its
    weight). Null or blank text is scored as one empty passage. There is no shuffle, so ids may be null or duplicated.
    Each text is loaded in full by one task, regardless of length. Empty input produces an empty result.
    """
    input_df = docs.select(struct(*keep).alias("kept"), or_empty("text"))
    score_schema = (
        "score double, n_passages long, key_passage long, key_attention double"
    )
    scored = map_texts(
        input_df,
        partial(_score_batches, model),
        f"{input_df.select('kept').schema.toDDL()}, {score_schema}",
    )
    return scored.select("kept.*", *scored.columns[1:])


def _build_bags(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        bags = passage_features(batch["text"])
        features = RaggedArray(
            bags.values.reshape(-1), bags.bounds * N_FEATURES
        ).to_binary()
        columns = {"doc_id": batch["doc_id"], "label": batch["label"]}
        yield pa.record_batch(
            {**columns, "n_passages": bags.lengths, "features": features}
        )


def _fit_sample(n_steps: int, sample: pa.Table) -> pa.Table:
    """Fit the model and return one row per parameter array. Bags are sorted so that task retries are deterministic."""
    order = pc.sort_indices(
        sample, [("doc_id", "ascending"), ("features", "ascending")]
    ).to_numpy()
    features = [
        np.frombuffer(sample["features"][row].as_buffer(), "<f4").reshape(
            -1, N_FEATURES
        )
        for row in order
    ]
    model = GatedAttention.fit(features, sample["label"].to_numpy()[order], n_steps)
    arrays = {"centre": model.centre, "spread": model.spread, **model.weights}
    return pa.Table.from_pylist(
        [
            {"name": name, "shape": array.shape, "values": array.ravel()}
            for name, array in arrays.items()
        ]
    )


def _score_batches(model: GatedAttention, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        bags = passage_features(batch["text"])
        output = model.forward(bags)
        key_passages = np.lexsort((-output.attention, bags.owners()))[bags.bounds[:-1]]
        yield pa.record_batch(
            {
                "kept": batch["kept"],
                # Round because floating-point error in matrix products varies with batch shape.
                "score": output.scores.round(10),
                "n_passages": bags.lengths,
                "key_passage": key_passages - bags.bounds[:-1],
                "key_attention": output.attention[key_passages].round(10),
            }
        )
