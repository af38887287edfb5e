"""Detect license notices in documents by exact phrase matching and template similarity.

Notices get reworded, rewrapped and filled in with names, so they are matched as sets of shingles
(word bigrams by default): a block of text matches a template if it contains enough of the
template's shingles. The join is exact. It orders shingles by ascending frequency and prunes with
the prefix, length and positional filters of Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection" (2008).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.llm import arrays
from rxloom.llm.corpus import stored, count_codes, select_deduplicated_texts
from rxloom.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from rxloom.sources.scratch import materialize

# A (label, text) pair.
LicenseNotice = tuple[str, str]

# Phrases that identify a license whenever their words appear consecutively.
LICENSE_PHRASES = (
    ("cc-by", "CC BY"),
    ("gpl", "General Public License"),
    ("reserved", "All rights reserved"),
)

# Standard notices and opening sentences of common public licenses.
LICENSE_TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by", "Creative Commons Attribution 3.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "CC0 Universal Public Domain Dedication"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Changing one word changes two shingles, so this allows one changed word in a 15-word notice.
CONTAINMENT_THRESHOLD = 0.85

_SCAN_SCHEMA = """
    doc_id long, n_words long, starts array<long>, phrases array<int>,
    blocks array<struct<first_word: long, stride: long, tokens: array<int>>>
"""


@stored
def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[LicenseNotice] = LICENSE_PHRASES,
    templates: Sequence[LicenseNotice] = LICENSE_TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = 2,
) -> DataFrame:
    """Return one row per document summarizing its phrase and template matches.

    ``n_words`` is the word count and ``n_base`` the number of phrase matches. ``first_word`` and
    ``last_word`` are the zero-based start positions of the first and last phrase match, or null.
    ``base_labels`` lists the matched phrase labels and ``labels`` adds the template labels; both
    are sorted. A template's label is suppressed if the document also matches a longer template
    that contains all its shingles. ``score`` is 1 if a phrase matches, otherwise the highest
    containment of a matching template, or 0 if nothing matches.

    See :mod:`rxloom.llm.corpus` for how invalid and duplicate rows are handled.
    """
    texts = select_deduplicated_texts(docs)
    containment_join = _ContainmentJoin(texts, templates, threshold, shingle_words)
    scanned = materialize(_scan(texts, _tokenize_notices(phrases), containment_join))
    phrase_summary = scanned.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"),
        F.sort_array(F.array_distinct(_lookup_labels(F.col("phrases"), phrases))).alias(
            "base_labels"
        ),
    )
    subsumed_ids = F.flatten(F.collect_set("outdoes"))
    template_summary = containment_join.matches(scanned).groupBy("doc_id")
    template_summary = template_summary.agg(
        _lookup_labels(
            F.array_except(F.collect_set("template"), subsumed_ids), templates
        ).alias("more"),
        F.max("containment").alias("best"),
    )
    all_labels = F.coalesce(F.array_union("base_labels", "more"), "base_labels")
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.zeroifnull("best"))
    return phrase_summary.join(
        template_summary.hint("shuffle_hash"), "doc_id", "left"
    ).select(
        *phrase_summary.columns,
        F.sort_array(all_labels).alias("labels"),
        score.alias("score"),
    )


@stored
def template_matches(
    docs: DataFrame,
    templates: Sequence[LicenseNotice] = LICENSE_TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = 2,
) -> DataFrame:
    """Return every text block containing at least ``threshold`` of a template's distinct shingles.

    Blocks are sized per template: they are twice its length and overlap by half. Any span of the
    template's length therefore fits entirely in one block, and templates match independently. A
    shingle belongs to the blocks in which it starts. Each row has the ``doc_id``, the block's
    ``first_word``, the ``template`` index, its ``label`` and the ``containment``.
    """
    texts = select_deduplicated_texts(docs)
    containment_join = _ContainmentJoin(texts, templates, threshold, shingle_words)
    return containment_join.matches(
        _scan(texts, _tokenize_notices([]), containment_join)
    ).drop("outdoes")


class _ContainmentJoin:
    """Set containment join between text blocks and templates.

    Each template is a set of tokens: shingle IDs assigned in ascending order of corpus frequency.
    """

    def __init__(
        self,
        texts: DataFrame,
        templates: Sequence[LicenseNotice],
        threshold: float,
        size: int,
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        template_words = _tokenize_notices(templates)
        min_length = template_words.counts().min(initial=size)
        if (
            not 1 <= size <= min_length
            or len(template_words.vocabulary) ** size > 2**63
        ):
            raise ValueError(
                f"these templates can't be cut into shingles of {size} words"
            )
        self._vocabulary = template_words.vocabulary
        self._size = size
        self._shingles = arrays.distinct(self._spelled(template_words)[1])
        self._tokens = np.arange(len(self._shingles))

        def extract_tokens(chunk: pa.Array) -> np.ndarray:
            return self._found_in(split_words(chunk, ALPHANUMERIC))[1]

        self._tokens = (
            count_codes(texts, extract_tokens, len(self._tokens))
            .argsort(kind="stable")
            .argsort()
        )
        positions, tokens = self._found_in(template_words)
        token_sets = [
            set(tokens[a:b].tolist())
            for a, b in pairwise(positions.searchsorted(template_words.bounds))
        ]
        self._prefixes, self._fewest = [], {}
        for template_id, (token_set, stride) in enumerate(
            zip(token_sets, template_words.counts().tolist())
        ):
            sorted_tokens = sorted(token_set)
            min_overlap = ceil(round(threshold * len(token_set), 9))
            self._fewest[stride] = min(
                min_overlap, self._fewest.get(stride, min_overlap)
            )
            metadata = (
                template_id,
                templates[template_id][0],
                [i for i, s in enumerate(token_sets) if s < token_set],
            )
            # Prefix filter: a block with none of the template's rarest tokens can't reach min_overlap.
            for position, token in enumerate(
                sorted_tokens[: len(sorted_tokens) - min_overlap + 1]
            ):
                self._prefixes.append(
                    (
                        stride,
                        token,
                        *metadata,
                        sorted_tokens,
                        sorted_tokens[:position],
                        min_overlap,
                    )
                )

    def blocks(self, words: TokenizedTexts) -> pa.Array:
        """Return each text's blocks as sorted token sets, skipping those too small to match."""
        positions, tokens = self._found_in(words)
        text_start = words.bounds[words.bounds.searchsorted(positions, "right") - 1]
        block_entries = [np.empty((0, 3), np.int64)]
        for stride, min_overlap in self._fewest.items():
            block_start = positions - (positions - text_start) % stride
            prev_block_start = np.maximum(block_start - stride, text_start)
            entries = arrays.distinct(
                np.stack([prev_block_start, block_start]) << 32 | tokens
            )
            sizes = np.diff(arrays.find_run_starts(entries >> 32), append=len(entries))
            eligible = entries[np.repeat(sizes >= min_overlap, sizes)]
            block_entries.append(
                np.column_stack(
                    [eligible >> 32, np.full(len(eligible), stride), eligible % 2**32]
                )
            )
        starts, strides, tokens = np.unique(np.concatenate(block_entries), axis=0).T
        block_offsets = arrays.find_run_starts(starts, strides)
        bounds = starts[block_offsets].searchsorted(words.bounds)
        fields = {
            "first_word": starts[block_offsets]
            - words.bounds[arrays.bounds_to_segment_ids(bounds)],
            "stride": strides[block_offsets],
            "tokens": arrays.unflatten_lists(
                tokens.astype(np.int32), np.append(block_offsets, len(tokens))
            ),
        }
        return arrays.unflatten_lists(pa.record_batch(fields).to_struct_array(), bounds)

    def matches(self, scanned: DataFrame) -> DataFrame:
        """Return the matching blocks; ``outdoes`` lists the shorter templates each match subsumes."""
        prefix_index = scanned.sparkSession.createDataFrame(
            self._prefixes,
            """stride long, token int, template int, label string, outdoes array<int>,
            wanted array<int>, rarer array<int>, needed int""",
        )
        size = F.size("tokens")
        min_overlap = min(self._fewest.values(), default=1)
        prefix = F.posexplode(F.slice("tokens", 1, size - min_overlap + 1)).alias(
            "place", "token"
        )
        candidates = (
            scanned.select("doc_id", F.inline("blocks"))
            .select("*", prefix)
            .join(F.broadcast(prefix_index), ["stride", "token"])
            .filter(size >= F.col("needed"))
            .filter(size - F.col("place") >= F.col("needed"))
            # Keep each pair only at its rarest shared token to deduplicate without a shuffle.
            .filter(~F.arrays_overlap("tokens", "rarer"))
        )
        overlap = F.size(F.array_intersect("tokens", "wanted"))
        containment = (overlap / F.size("wanted")).alias("containment")
        verified = candidates.filter(overlap >= F.col("needed"))
        return verified.select(
            "doc_id", "first_word", "template", "label", containment, "outdoes"
        )

    def _found_in(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and token of each shingle that occurs in a template.

        Other shingles are skipped because they don't contribute to containment.
        """
        positions, codes = self._spelled(words)
        indices = arrays.lookup_sorted_indices(self._shingles, codes)
        return positions[indices >= 0], self._tokens[indices[indices >= 0]]

    def _spelled(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and integer code of each shingle made only of template words.

        A code uses the word IDs as digits, with the vocabulary size as the base.
        """
        word_ids = words.coded_as(self._vocabulary).astype(np.int64)
        positions = np.flatnonzero(word_ids >= 0)
        text_end = words.bounds[words.bounds.searchsorted(positions, "right")]
        positions = positions[positions + self._size <= text_end]
        shingles = word_ids[positions[:, None] + np.arange(self._size)]
        in_vocabulary = (shingles >= 0).all(axis=1)
        return positions[in_vocabulary], shingles[in_vocabulary] @ len(
            self._vocabulary
        ) ** np.arange(self._size)


def _lookup_labels(indices: Column, notices: Sequence[LicenseNotice]) -> Column:
    labels = F.array(*(F.lit(label) for label, _ in notices)).cast("array<string>")
    return F.transform(indices, lambda index: labels[index])


def _tokenize_notices(notices: Sequence[LicenseNotice]) -> TokenizedTexts:
    words = split_words(
        pa.array([text for _, text in notices], pa.string()), ALPHANUMERIC
    )
    if not words.counts().all():
        raise ValueError("every phrase and template needs a word")
    return words


def _scan(
    texts: DataFrame, phrases: TokenizedTexts, containment_join: _ContainmentJoin
) -> DataFrame:
    """Tokenize each text once to extract both its phrase matches and its blocks."""

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            words = split_words(chunk["text"], ALPHANUMERIC)
            columns = {
                **_find_phrase_matches(words, phrases),
                "blocks": containment_join.blocks(words),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_words": words.counts(), **columns}
            )

    return texts.mapInArrow(scan_batches, _SCAN_SCHEMA)


def _find_phrase_matches(
    words: TokenizedTexts, phrases: TokenizedTexts
) -> dict[str, pa.Array]:
    """Return each text's match positions (``starts``) and matched phrase indices (``phrases``)."""
    tokens = words.coded_as(phrases.vocabulary)
    text_end = words.bounds[words.texts() + 1]
    matches = [np.empty(0, np.int64)]
    for phrase_id, length in enumerate(phrases.counts()):
        first_token, *remaining_tokens = phrases.ids[phrases.bounds[phrase_id] :][
            :length
        ]
        starts = np.flatnonzero(tokens == first_token)
        starts = starts[starts + length <= text_end[starts]]
        for offset, token in enumerate(remaining_tokens, 1):
            starts = starts[tokens[starts + offset] == token]
        matches.append(starts << 32 | phrase_id)
    packed_matches = np.sort(np.concatenate(matches))
    starts = packed_matches >> 32
    bounds = np.searchsorted(starts, words.bounds)
    return {
        "starts": arrays.unflatten_lists(
            starts - words.bounds[arrays.bounds_to_segment_ids(bounds)], bounds
        ),
        "phrases": arrays.unflatten_lists(packed_matches.astype(np.int32), bounds),
    }
