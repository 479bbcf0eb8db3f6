"""Derive a single label from the funnel stages that a session reached.

A session's stages are aggregated into a bitmask. Unlike a set of strings, a bitmask has a fixed
size, is partially aggregated before the shuffle, and keeps streaming state small.
"""

from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.names import STAGES

# Stages defined by the reporting service, in funnel order.
REPORTED_STAGES = (
    "ALL_VISITS",
    "PRODUCT_VIEW",
    "ADD_TO_CART",
    "CHECKOUT",
    "TRANSACTION",
)
VISIT = "ALL_VISITS"
PURCHASE = "TRANSACTION"

# Maps each of the six labels (a session's stages, sorted and joined with '|') to its name.
STAGE_NAMES = {
    "ALL_VISITS": "all_visits",
    "ALL_VISITS|PRODUCT_VIEW": "product_view",
    "ADD_TO_CART|ALL_VISITS|PRODUCT_VIEW": "add_to_cart",
    "ADD_TO_CART|ALL_VISITS|CHECKOUT|PRODUCT_VIEW": "checkout_with_add_to_cart",
    "ALL_VISITS|CHECKOUT|PRODUCT_VIEW": "checkout_without_add_to_cart",
    "TRANSACTION": "transaction",
}
STAGE_LABELS = {name: label for label, name in STAGE_NAMES.items()}
# A product view implies a visit, even if the report omits it.
IMPLIED_LABELS = {"PRODUCT_VIEW": "ALL_VISITS|PRODUCT_VIEW"}

# All stored values that can be part of a label, including already joined stages. Value n maps to
# bit n + 1, and bit 0 is reserved for unrecognized values.
_PARTIAL_LABELS = sorted(
    {
        "|".join(stages[start:end])
        for stages in (label.split("|") for label in STAGE_NAMES)
        for start, end in combinations(range(len(stages) + 1), 2)
    }
)
_STAGE_BITS = {part: 2 << index for index, part in enumerate(_PARTIAL_LABELS)}


@cache
def _build_labels_by_mask() -> dict[int, str]:
    labels = {}
    for size in range(1, len(REPORTED_STAGES)):
        for parts in combinations(_PARTIAL_LABELS, size):
            joined = "|".join(parts)
            label = IMPLIED_LABELS.get(joined, joined)
            if label in STAGE_NAMES:
                labels[sum(_STAGE_BITS[part] for part in parts)] = label
    return labels


def stage_bit(stage: str = "shopping_stage") -> Column:
    """Return the bit flag for a stored stage. Aggregate a session's flags with ``bit_or``."""
    when_clauses = " ".join(
        f"WHEN {stage} = '{part}' THEN {bit}" for part, bit in _STAGE_BITS.items()
    )
    return F.expr(
        f"CASE WHEN contains({stage}, '{PURCHASE}') THEN {_STAGE_BITS[PURCHASE]} {when_clauses} ELSE 1 END"
    )


def stage_label(mask: str) -> Column:
    """Map a bitmask to its label. Purchases take precedence; unknown masks default to a visit."""
    when_clauses = " ".join(
        f"WHEN {mask} = {bits} THEN '{label}'"
        for bits, label in _build_labels_by_mask().items()
    )
    return F.expr(
        f"CASE WHEN {mask} & {_STAGE_BITS[PURCHASE]} > 0 THEN '{PURCHASE}' {when_clauses} ELSE '{VISIT}' END"
    )


def stage_name(label: str = "shopping_stage") -> Column:
    """Map a label to its stage name, which is also the name of its probability column."""
    map_entries = ", ".join(f"'{key}', '{name}'" for key, name in STAGE_NAMES.items())
    return F.expr(f"map({map_entries})[{label}]")


def stage_index(label: str = "shopping_stage") -> Column:
    """Map a label to its zero-based index in the network's outputs."""
    map_entries = ", ".join(
        f"'{STAGE_LABELS[name]}', {index}" for index, name in enumerate(STAGES)
    )
    return F.expr(f"map({map_entries})[{label}]")
