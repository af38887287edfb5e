"""Select raw documents that resemble a target corpus using importance resampling.

This follows Xie, Santurkar, Ma and Liang, "Data selection for language models via importance
resampling" (2023). A bag-of-n-grams model over hashed unigrams and bigrams is fitted to each of the
target and raw corpora. A document's importance weight is its target-to-raw likelihood ratio.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement
in proportion to their weights.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.llm import arrays
from rxloom.llm.corpus import (
    stored,
    count_codes,
    select_deduplicated_texts,
    uniform_draw,
)
from rxloom.llm.words import WORDS_AND_PUNCTUATION, split_words
from rxloom.operators.ordering import with_row_number
from rxloom.sources.scratch import materialize

# Pseudocount per bucket. Smooths the target model towards the raw model so that low-count
# buckets have little influence.
SMOOTHING = 100.0


@stored
def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    *,
    buckets: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction ``share`` of ``docs``, weighted by similarity to ``target``'s ``text``.

    Returns each ``doc_id`` with its ``n_grams``, ``log_weight``, 1-based ``draw_rank`` and a
    ``selected`` flag. The sample depends only on the ids, texts and seed. Tokens are
    ASCII-lowercased words and runs of punctuation.

    The log weight is 0 for texts with no tokens, and for all texts if the target is empty. Ties
    are broken by ``doc_id``. Edge cases in ``docs`` are handled as described in
    :mod:`rxloom.llm.corpus`; every row of ``target`` is counted.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share must be between 0 and 1, not {share}")
    texts = select_deduplicated_texts(docs)
    target_counts, raw_counts = (
        count_codes(df, lambda c: _hash_ngrams(c, buckets)[1], buckets)
        for df in (target, texts)
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log((target_counts + SMOOTHING) / (expected_counts + SMOOTHING))

    def compute_log_weights(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            text_indices, bucket_ids = _hash_ngrams(chunk["text"], buckets)
            log_weights = np.bincount(text_indices, log_ratios[bucket_ids], len(chunk))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_grams": np.bincount(text_indices, minlength=len(chunk)),
                    "log_weight": log_weights.astype(np.float64),
                }
            )

    weighted = materialize(
        texts.mapInArrow(
            compute_log_weights, "doc_id long, n_grams long, log_weight double"
        )
    )
    perturbed = weighted.withColumn(
        "key", F.col("log_weight") - F.log(-F.log(uniform_draw(seed)))
    )
    ranked = with_row_number(perturbed, [F.desc("key"), "doc_id"], "draw_rank")
    is_selected = F.col("draw_rank") <= round(share * weighted.count())
    return ranked.select(*weighted.columns, "draw_rank", is_selected.alias("selected"))


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    words = split_words(texts, WORDS_AND_PUNCTUATION)
    hashes = words.vocabulary_hashes()[words.ids]
    text_indices = words.texts()
    # Repeated-token bigrams share one feature, since repetition is the same signal for any word.
    bigram_hashes = (arrays.mix64(hashes[:-1]) + hashes[1:]) * (
        hashes[:-1] != hashes[1:]
    )
    is_same_text = text_indices[:-1] == text_indices[1:]
    bucket_ids = np.concatenate([hashes, bigram_hashes[is_same_text]]) % np.uint64(
        buckets
    )
    return np.concatenate(
        [text_indices, text_indices[1:][is_same_text]]
    ), bucket_ids.view(np.int64)
