"""Secret detection and redaction using only native Spark expressions.

Three regexes match known secret formats. In addition, every long run of a single character class
is a candidate, and is flagged if any window in it meets the class's Shannon entropy threshold.
The sliding window updates two character counts per step. An allow-list suppresses false positives
among these candidates; it never suppresses a match of the three regexes.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log2

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.llm.spans import extract_span_texts, find_all, let

ENTROPY = "entropy"
MASK = "[SECRET]"
# Sums of count * log2(count) use fixed-point integers, so sliding accumulates no rounding error.
_FIXED_POINT_SCALE = 1 << 32


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose full match is a secret if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold (``bits``) over ``window`` consecutive characters."""

    alphabet: str
    window: int
    bits: float

    @property
    def pattern(self) -> str:
        escaped = "".join(c if c.isalnum() else f"\\{c}" for c in self.alphabet)
        return f"(?<![{escaped}])[{escaped}]{{{self.window},}}"


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
# Each threshold is at least two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=32, bits=3.2),
    CharacterClass(string.ascii_letters + string.digits, window=20, bits=3.7),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", window=32, bits=4.3),
)
# Known false positives: strings without a digit, lowercase paths and slugs (including UUIDs),
# placeholders, sequential characters, and Subresource Integrity hashes.
ALLOW_LIST = (
    r"^\D+$",
    r"^(?=[a-z0-9/_-]+$)(?!.*[a-z0-9]{20})",
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
    r"^sha(1|256|384|512)-",
)


def find_secret_spans(
    text: Column | str,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all secret spans as ``ARRAY<STRUCT<kind, start, end>>``, with code point offsets.

    Spans may overlap. They are sorted by start, then by kind (``KNOWN_SECRET_PATTERNS`` order, with
    'entropy' last), then by end. Runs matched by multiple classes are deduplicated. Null or empty
    text yields no spans, long text is never truncated, and each row is processed independently.
    """

    def find_sorted_spans(content: Column) -> Column:
        matches = [
            _find_known_secrets(content, pattern) for pattern in KNOWN_SECRET_PATTERNS
        ]
        runs = (
            _find_high_entropy_runs(content, char_class, allow_list)
            for char_class in classes
        )
        matches += [F.array_distinct(F.concat(*runs))] if classes else []
        return F.sort_array(
            F.concat(*map(_to_sortable_spans, matches, range(len(matches))))
        )

    kinds = F.lit([*(pattern.kind for pattern in KNOWN_SECRET_PATTERNS), ENTROPY])
    return F.transform(
        let(F.coalesce(text, F.lit("")), find_sorted_spans),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def redact(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace sorted ``spans`` with ``mask``, merging overlapping spans. Null text stays null."""

    def apply_mask(sorted_spans: Column) -> Column:
        # With starts and ends sorted independently, text is unmasked exactly where the n-th end
        # precedes the next start.
        ends = F.sort_array(F.array_prepend(sorted_spans["end"], 0))
        starts = F.array_append(sorted_spans["start"], F.length(text))
        gaps = F.zip_with(
            ends, starts, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
        )
        unmasked = extract_span_texts(
            text, F.filter(gaps, lambda gap: gap["start"] <= gap["end"])
        )
        return F.when(F.size(sorted_spans) > 0, F.array_join(unmasked, mask)).otherwise(
            text
        )

    return let(spans, apply_mask)


def meets_entropy_threshold(candidate: Column, char_class: CharacterClass) -> Column:
    """Check whether any window in a run of ``char_class`` characters meets its entropy threshold.

    The entropy of ``w`` characters is ``log2(w) - sum(count * log2(count)) / w``. The sum is the
    window's redundancy; adding or removing a character changes only one of its terms.
    """
    window = char_class.window
    alphabet = F.lit(char_class.alphabet)
    terms = [
        round(_FIXED_POINT_SCALE * count * log2(max(count, 1)))
        for count in range(window + 1)
    ]
    deltas = F.array(
        *(F.lit(curr - prev).cast("long") for prev, curr in pairwise(terms))
    )
    max_redundancy = round(
        _FIXED_POINT_SCALE * window * (log2(window) - char_class.bits)
    )

    def build_state(counts: Column, redundancy: Column, is_full: Column) -> Column:
        reached = is_full & (redundancy <= max_redundancy)
        return F.struct(
            counts.alias("n"), redundancy.alias("redundancy"), reached.alias("reached")
        )

    def slide_window(state: Column, step: Column) -> Column:
        added = step["enters"]
        removed = step["leaves"]
        counts = state["n"]
        decrement = F.when(removed >= 0, deltas[counts[removed] - 1]).otherwise(0)
        next_counts = F.transform(
            counts,
            lambda n, c: F.when(c == added, n + 1)
            .when(c == removed, n - 1)
            .otherwise(n),
        )
        next_state = build_state(
            next_counts,
            state["redundancy"] + deltas[counts[added]] - decrement,
            step["full"],
        )
        return F.when(state["reached"] | (added == removed), state).otherwise(
            next_state
        )

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, index: F.struct(
                symbol.alias("enters"),
                F.when(index >= window, symbols[index - window])
                .otherwise(-1)
                .alias("leaves"),
                (index >= window - 1).alias("full"),
            ),
        )

    symbols = F.transform(F.split(candidate, ""), lambda c: F.position(c, alphabet) - 1)
    zeros = F.array_repeat(F.lit(0), len(char_class.alphabet))
    initial_state = build_state(zeros, F.lit(0).cast("long"), F.lit(False))
    return F.aggregate(let(symbols, build_steps), initial_state, slide_window)[
        "reached"
    ]


def _find_known_secrets(text: Column, secret_pattern: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = F.regexp_extract(
            match["text"], secret_pattern.pattern, secret_pattern.group
        )
        return F.length(value) >= secret_pattern.min_length

    return F.filter(find_all(text, secret_pattern.pattern), meets_min_length)


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    return F.filter(
        find_all(text, char_class.pattern),
        lambda run: ~run["text"].rlike(allow_regex)
        & meets_entropy_threshold(run["text"], char_class),
    )


def _to_sortable_spans(matches: Column, rank: int) -> Column:
    """Convert matches to structs whose fields are in sort key order: start, rank, end."""
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"),
            F.lit(rank).alias("rank"),
            match["end"].alias("end"),
        ),
    )
