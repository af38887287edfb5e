"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_SPACES = r"[^\x20\x09-\x0D]+"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "Word",
    "ÉCOLE École STRASSE Straße İ K",
    "no break and wide　spaces \x00 zero\x1f",
    "🙂 日本語のテキスト 🙂",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    count row id node size start stop key score kept weight repeats component term phrase part side
    origin place
""".split()

Rows = Sequence[tuple[int | None, str | None]]


def tokenize(text: str | None, pattern: str) -> list[str]:
    """Lowercase ASCII letters only and return the tokens matching the pattern."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def random_text(rng: random.Random, length: int, vocabulary: int = 2_000) -> str:
    """Generate a text of `length` random synthetic words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs from 0, then append edge-case texts and extreme, null and duplicate IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    first_text = rows[0][1]
    extreme_id_rows = [(-(2**63), first_text), (2**63 - 1, first_text)]
    return [*rows, *extreme_id_rows, (None, first_text), rows[0], (1, None)]


def texts_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, then repartition."""
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in rows.columns
    }
    return rows.withColumns(extra_columns).repartition(3)


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open spans."""
    spans = []
    for position in sorted(positions):
        if spans and spans[-1]["stop"] == position:
            spans[-1]["stop"] += 1
        else:
            spans.append({"start": position, "stop": position + 1})
    return spans
