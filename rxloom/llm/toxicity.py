"""A toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Moderators confirm what is toxic, but seldom vouch for what isn't. Non-negative
positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) needs no clean examples:
given the share of toxic texts, the loss on clean ones is the loss on unlabelled ones minus the
part that the toxic ones among them cause.

The model is a logistic regression on cues: words and word beginnings that are significantly more
common in the confirmed texts than in the whole corpus. A text scores as its worst passage does, so
harmless words around an insult don't hide it. The model is hashed into a fixed number of slots, and
the executors sum its gradients, so nothing that reaches the driver grows with the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName
from rxloom.llm import arrays
from rxloom.llm.corpus import lean, sample_by_id, select_deduplicated_texts
from rxloom.llm.linear import logit, sigmoid
from rxloom.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from rxloom.sources.scratch import dropping_work_tables, materialize

# The lengths in bytes of the word beginnings that stand for a stem in all its inflections.
STEM_BYTES = (4, 5, 6, 7, 8)

# A cue is in this many confirmed texts at least.
MIN_CUE_DOC_FREQUENCY = 3

# A word that clean texts use in passing may still be a cue where it comes this often.
HIGH_TERM_FREQUENCY = 3

# Every run of this many words is a passage. A shorter text is one passage.
PASSAGE_WORDS = 256

# Cues that hash to one slot share its weight.
NUM_SLOTS = 2**18

_BLOOM_BITS_PER_FEATURE = 4
_TRAINING_STEPS = 30
_LEARNING_RATE = 0.4
_INITIAL_WEIGHT = 0.1
_WEIGHT_VARIANCE = 16.0
_LOSS_SLACK = 0.02
# Weights are summed as multiples of this, so that no score depends on the texts beside it.
_WEIGHT_UNIT = 2.0**-24


class _Uses(NamedTuple):
    """The uses of cues in some texts: each one's slot, and how many the passage from it holds."""

    bounds: np.ndarray
    slots: np.ndarray
    reach: np.ndarray

    @classmethod
    def unpacked(cls, rows: pa.Array) -> "_Uses":
        data, bounds = arrays.flatten_bytes(rows)
        return cls(bounds // 8, *np.frombuffer(data, "<i4").reshape(-1, 2).T)

    def packed(self) -> pa.Array:
        data = np.column_stack([self.slots, self.reach]).astype("<i4").tobytes()
        return arrays.unflatten_bytes(data, self.bounds * 8).cast(pa.binary())

    def worst_passages(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's margin, and the text and slot of every use in the passages that gave them."""
        before = arrays.lengths_to_bounds(
            np.rint(weights / _WEIGHT_UNIT).astype(np.int64)[self.slots]
        )
        sums = before[np.arange(len(self.slots)) + self.reach] - before[:-1]
        owners = arrays.bounds_to_segment_ids(self.bounds)
        highest = np.zeros(len(self.bounds) - 1, np.int64)
        np.maximum.at(highest, owners, sums)
        starts = np.flatnonzero(sums == highest[owners])
        starts = starts[arrays.find_run_starts(owners[starts])]
        inside = arrays.concat_ranges(starts, self.reach[starts])
        return highest * _WEIGHT_UNIT + weights[-1], owners[inside], self.slots[inside]


@dataclass(frozen=True)
class ToxicityModel:
    """For each slot a 64-bit Bloom filter of its ``cues`` and a weight, and then the intercept."""

    cues: np.ndarray
    weights: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """How likely each whole text is to be toxic, from 0 to 1. Null scores as an empty text."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for rows in arrays.slice_texts_by_size(texts):
                margins[rows] = _find_cue_occurrences(
                    texts[rows], self.cues
                ).worst_passages(self.weights)[0]
            return pa.array(sigmoid(margins))

        return toxicity(text)


@lean
@dropping_work_tables()
def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Learn from ``docs``, of which those with a ``doc_id`` in ``confirmed`` are known as toxic.

    Copies of a text count as one text, which is confirmed if any of them is. ``prior`` is the share
    of toxic ones among the different texts. All features are counted over all texts, and every
    telling one enters the model. The weights are fitted on at most ``max_examples`` confirmed texts
    and as many unlabelled ones.

    Without a confirmed text, or with a prior of 0 or 1, every text scores the prior. Odd rows are
    treated as :mod:`rxloom.llm.corpus` says.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must be between 0 and 1, not {prior}")
    texts = select_deduplicated_texts(docs)
    different = materialize(
        deduplicate_labelled_texts(texts, confirmed.select("doc_id", F.expr("1 toxic")))
    )
    known = different.filter("toxic = 1")
    n_known = known.count()
    if not n_known or prior in (0, 1):
        return ToxicityModel(
            np.zeros(NUM_SLOTS, np.int64), np.append(np.zeros(NUM_SLOTS), logit(prior))
        )

    cues, credibility = _select_predictive_features(
        _count_features(texts, different), n_known / different.count()
    )
    positives = sample_by_id(texts, known, max_examples)
    unlabelled = sample_by_id(texts, different, max_examples, seed=1)
    return ToxicityModel(
        cues,
        _fit(PositiveUnlabelledRisk(positives, unlabelled, cues, prior), credibility),
    )


def deduplicate_labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """For each different text, its least ``doc_id`` and the number of its ``copies``, from 1.

    ``toxic`` is the greatest label of any copy, or null if none has one.
    """
    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    label = F.max("toxic").alias("toxic")
    labelled = digests.join(labels.groupBy("doc_id").agg(label), "doc_id", "left")
    first = F.min("doc_id").alias("doc_id")
    copies = F.count("*").alias("copies")
    return labelled.groupBy("digest").agg(first, copies, label).drop("digest")


class PositiveUnlabelledRisk:
    """The risks on clean and on toxic texts, estimated from confirmed and unlabelled ones.

    The texts' cues are stored once. Each call is one job, in which the tasks sum their texts'
    losses and gradients by slot.
    """

    def __init__(
        self,
        positives: DataFrame,
        unlabelled: DataFrame,
        cues: np.ndarray,
        prior: float,
    ):
        def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.split_batches(batches):
                yield chunk.set_column(
                    0, "uses", _find_cue_occurrences(chunk["text"], cues).packed()
                )

        texts = positives.selectExpr("text", "true AS is_confirmed")
        texts = texts.union(unlabelled.selectExpr("text", "false"))
        described = texts.mapInArrow(describe, "uses binary, is_confirmed boolean")
        self._examples = materialize(described.hint("rebalance"))
        self.prior = prior
        counts = self._examples.selectExpr(
            "count_if(is_confirmed)", "count_if(NOT is_confirmed)"
        )
        self.n_positives, self.n_unlabelled = counts.first()

    def __call__(self, weights: np.ndarray) -> list[tuple[float, np.ndarray]]:
        """The risk and its gradient, first of the clean texts and then of the toxic ones."""
        of_confirmed = self.prior / self.n_positives
        of_unlabelled = 1 / self.n_unlabelled
        in_use = np.flatnonzero(weights)
        sent = weights[in_use]

        def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # After the slots come the intercept and the risk itself.
            sums = np.zeros((2, NUM_SLOTS + 2))
            current = np.bincount(in_use, sent, NUM_SLOTS + 1)
            for batch in arrays.coalesce_batches(batches, arrays.CHUNK_BYTES):
                margins, texts, slots = _Uses.unpacked(batch["uses"]).worst_passages(
                    current
                )
                is_confirmed = batch["is_confirmed"].to_numpy(zero_copy_only=False)
                as_clean = np.where(is_confirmed, -of_confirmed, of_unlabelled)
                as_toxic = np.where(is_confirmed, of_confirmed, 0)
                for total, sign, shares in zip(sums, (1, -1), (as_clean, as_toxic)):
                    losses, slopes = shares * _bounded_loss(margins, sign)
                    total[:NUM_SLOTS] += np.bincount(slots, slopes[texts], NUM_SLOTS)
                    total[NUM_SLOTS:] += slopes.sum(), losses.sum()
            found = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch([found, *sums[:, found]], ["slot", "clean", "toxic"])

        by_task = self._examples.mapInArrow(
            add_up, "slot long, clean double, toxic double"
        )
        slots, *totals = by_task.groupBy("slot").sum("clean", "toxic").toArrow().columns
        sums = (
            np.bincount(slots.to_numpy(), total.to_numpy(), NUM_SLOTS + 2)
            for total in totals
        )
        return [(total[-1], total[:-1]) for total in sums]


def _bounded_loss(margins: np.ndarray, sign: int) -> np.ndarray:
    """The losses of taking texts for clean (1) or for toxic (-1), and their slopes.

    The log loss is bounded, or a prior that is a little too high would lift all scores.
    """
    right = sigmoid(-sign * margins)
    slopes = sign * right * (1 - right) / (right + _LOSS_SLACK)
    return np.stack([np.log((1 + _LOSS_SLACK) / (right + _LOSS_SLACK)), slopes])


def _fit(risk: PositiveUnlabelledRisk, credibility: np.ndarray) -> np.ndarray:
    """Minimize the non-negative risk with Adam.

    The less credible a slot's cue, the more its weight is shrunk. Otherwise one that is due to
    chance would condemn the long texts in which it happens to bunch.
    """
    has_cue = credibility > 0
    variance = _WEIGHT_VARIANCE * credibility.clip(1e-3) ** 2
    weights = np.append(has_cue * _INITIAL_WEIGHT, logit(risk.prior))
    shrinkage = np.append(has_cue / variance, 0) * risk.prior / risk.n_positives
    mean, square = np.zeros((2, len(weights)))
    for step in range(1, _TRAINING_STEPS + 1):
        (clean_risk, clean_slope), (_, toxic_slope) = risk(weights)
        # A true risk can't be negative. An estimate that is shows overfitting, which is undone.
        gradient = clean_slope + toxic_slope if clean_risk >= 0 else -clean_slope
        gradient += shrinkage * weights
        mean += 0.3 * (gradient - mean)
        square += 0.1 * (gradient**2 - square)
        direction = mean / (1 - 0.7**step) / (np.sqrt(square / (1 - 0.9**step)) + 1e-12)
        weights -= _LEARNING_RATE * (1 - (step - 1) / _TRAINING_STEPS) * direction
        # No cue may vouch for a text.
        weights[:-1] = weights[:-1].clip(0)
    return weights


def _select_predictive_features(
    counts: DataFrame, share: float
) -> tuple[np.ndarray, np.ndarray]:
    """The features of whose texts over ``share`` are confirmed, by a likelihood ratio.

    For each slot this gives their filter, and the best one's credibility: the share of its evidence
    that chance doesn't explain.
    """
    hits, total = F.col("hits"), F.col("texts")
    missed = total - hits
    evidence = hits * (F.log(hits) - F.log(total * share))
    evidence += missed * (
        F.log(F.greatest(missed, F.lit(1))) - F.log(total * (1 - share))
    )
    # Of that many features, about one would have this much evidence by chance.
    by_chance = float(np.log1p(counts.count()))
    telling = counts.filter((hits > total * share) & (evidence > by_chance))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, sure in (batch.columns for batch in batches):
            columns = [*_compute_slots_and_masks(features.to_numpy()), sure]
            yield pa.record_batch(columns, ["slot", "mark", "sure"])

    marks = telling.select("feature", (1 - by_chance / evidence).alias("sure"))
    marks = marks.mapInArrow(mark, "slot long, mark long, sure double")
    by_slot = marks.groupBy("slot").agg(F.bit_or("mark"), F.max("sure")).toArrow()
    slots, filters, sure = (column.to_numpy() for column in by_slot.columns)
    cues = np.zeros(NUM_SLOTS, np.int64)
    credibility = np.zeros(NUM_SLOTS)
    cues[slots], credibility[slots] = filters, sure
    return cues, credibility


def _count_features(texts: DataFrame, different: DataFrame) -> DataFrame:
    """How many different ``texts`` use each ``feature``, and how many confirmed ones: its ``hits``.

    A feature has one row for any use and one for insistent use, where the hits suffice for a cue.
    """
    names = ["texts", "hits", "insistent_texts", "insistent_hits"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            words = split_words(chunk["text"], ALPHANUMERIC)
            features = arrays.distinct(_extract_features(words))
            features = features[features != 0]
            rows, found, uses = _count_occurrences(words, features)
            weights = [chunk[name].to_numpy()[rows] for name in ("texts", "hits")]
            sums = [
                np.bincount(found[some], weight[some], len(features)).astype(np.int64)
                for some in (slice(None), uses >= HIGH_TERM_FREQUENCY)
                for weight in weights
            ]
            yield pa.record_batch([features, *sums], ["feature", *names])

    # Every document counts as one unconfirmed text. A further row takes back a text's surplus
    # copies and adds its hit, so that only copied and confirmed texts have to be stored.
    amounts = different.filter("copies > 1 OR toxic = 1").selectExpr(
        "doc_id", "1 - copies AS texts", "coalesce(toxic, 0) AS hits"
    )
    corrections = materialize(
        texts.join(amounts.hint("shuffle_hash"), "doc_id").drop("doc_id")
    )
    weighted = texts.selectExpr("text", "1 AS texts", "0 AS hits").unionByName(
        corrections
    )
    by_chunk = weighted.mapInArrow(
        count, ", ".join(f"{name} long" for name in ["feature", *names])
    )
    totals = by_chunk.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in names)
    )
    counts = totals.selectExpr(
        "feature", f"stack(2, {', '.join(names)}) AS (texts, hits)"
    )
    return materialize(counts.filter(F.col("hits") >= MIN_CUE_DOC_FREQUENCY))


def _find_cue_occurrences(texts: pa.Array, cues: np.ndarray) -> _Uses:
    words = split_words(texts, ALPHANUMERIC)
    features = _extract_features(words)
    slots, marks = _compute_slots_and_masks(features)
    is_cue = (cues[slots] & marks == marks) & (features != 0)
    telling = np.flatnonzero(is_cue.any(axis=1)[words.ids])
    rows, columns = np.nonzero(is_cue[words.ids[telling]])
    places = telling[rows]
    bounds = np.searchsorted(places, words.bounds)
    ends = np.minimum(
        places + PASSAGE_WORDS, words.bounds[arrays.bounds_to_segment_ids(bounds) + 1]
    )
    reach = np.searchsorted(places, ends) - np.arange(len(places))
    return _Uses(bounds, slots[words.ids[places], columns], reach)


def _compute_slots_and_masks(features: np.ndarray) -> list[np.ndarray]:
    """Each feature's slot, and the bits that it sets in that slot's filter."""
    hashes = arrays.mix64(features.view(np.uint64)).view(np.int64)
    bits = [
        1 << (hashes >> 32 + 6 * number & 63)
        for number in range(_BLOOM_BITS_PER_FEATURE)
    ]
    return [hashes & NUM_SLOTS - 1, np.bitwise_or.reduce(bits)]


def _count_occurrences(
    words: TokenizedTexts, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text has which of the sorted features, and how often; in order of the texts."""
    of_entry = arrays.lookup_sorted_indices(features, _extract_features(words))
    telling = np.flatnonzero((of_entry >= 0).any(axis=1)[words.ids])
    found = of_entry[words.ids[telling]]
    pairs = (words.texts()[telling, None] << 32 | found)[found >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs % 2**32, counts


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """For each vocabulary entry, a row with its hash and its beginnings; 0 where it's too short."""
    data, bounds = arrays.flatten_bytes(words.vocabulary)
    eight_bytes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))[
        bounds[:-1]
    ]
    masks = np.array([256**length - 1 for length in STEM_BYTES], np.uint64)
    stems = (eight_bytes[:, None] & masks) * (np.diff(bounds)[:, None] >= STEM_BYTES)
    return np.column_stack([words.vocabulary_hashes(), stems]).view(np.int64)
