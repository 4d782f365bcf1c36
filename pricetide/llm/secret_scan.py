"""Detect credentials in text using regex patterns and Shannon entropy."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from pricetide.llm.arrays import rebatch_by_size
from pricetide.llm.columns import select_id_and_text

Span = tuple[str, int, int]


@dataclass(frozen=True)
class PatternDetector:
    """Regex detector that flags matches whose capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


@dataclass(frozen=True)
class EntropyDetector:
    """Sliding-window detector that flags `window` characters of a class with at least `min_bits` of entropy.

    Long words can also reach the threshold, so a run of the character class is a candidate only if it
    contains the `needs` pattern. A run shorter than the window must also have at least `min_length`
    characters and contain the `short_needs` pattern. It is scored as a single window, with the threshold
    scaled to the maximum entropy possible for its length.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    needs: str = ""
    min_length: int | None = None
    short_needs: str = ""

    @property
    def shortest(self) -> int:
        return self.min_length or self.window


PATTERN_DETECTORS = (
    PatternDetector(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    PatternDetector("access", r"AKIA[A-Z0-9]{16,}"),
    PatternDetector("hex", r"[0-9a-f]{24,}"),
)

# Ordered from narrowest to widest character class. Nearly every random 32-character key passes its threshold.
ENTROPY_DETECTORS = (
    EntropyDetector(
        "entropy_hex",
        "0-9A-Fa-f",
        window=20,
        min_bits=2.9,
        needs=r"[0-9][A-Fa-f]|[A-Fa-f][0-9]",
    ),
    EntropyDetector(
        "entropy_base32", "A-Z0-9", window=20, min_bits=3.4, needs=r"[A-Z][0-9]+[A-Z]"
    ),
    EntropyDetector(
        "entropy_base64",
        "A-Za-z0-9+/_-",
        window=24,
        min_bits=3.9,
        needs=r"[A-Za-z][0-9]+[A-Za-z]|[a-z][A-Z]{2}[a-z]",
        min_length=16,
        short_needs=r"[a-z].*[A-Z]|[A-Z].*[a-z]",
    ),
)

# High-entropy false positives: UUIDs, labelled digests, inline images, placeholders and alphabet sequences.
ALLOWLIST_PATTERNS = (
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i)\b(?:md5|sha-?(?:1|256|384|512)|commit|checksum)[-:= ]{1,3}[a-z0-9+/_-]+",
    r";base64,[A-Za-z0-9+/]+",
    r"(?i)(?<![\w+/-])[\w+/-]*?(?:example|placeholder|abcdefgh|01234567)[\w+/-]*",
)


def find_secrets(
    docs: DataFrame,
    pattern_detectors: Sequence[PatternDetector] = PATTERN_DETECTORS,
    entropy_detectors: Sequence[EntropyDetector] = ENTROPY_DETECTORS,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Return `doc_id` and the `spans` found by `scan_text` for each row of `docs`.

    Null or empty text has no spans. Other columns are ignored, and duplicate rows are preserved.
    """
    span_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            spans = [
                scan_text(text or "", pattern_detectors, entropy_detectors, allowed)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, span_type)}
            )

    return select_id_and_text(docs).mapInArrow(
        scan_batches,
        "doc_id long, spans array<struct<kind string, start long, end long>>",
    )


def scan_text(
    text: str,
    pattern_detectors: Sequence[PatternDetector] = PATTERN_DETECTORS,
    entropy_detectors: Sequence[EntropyDetector] = ENTROPY_DETECTORS,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> list[Span]:
    """Return all secrets as (kind, start, end) in code points, sorted by start and then by detector order.

    Every pattern detector match is reported. A high-entropy span is added unless more than half of it
    is covered by spans already reported or by matches of the `allowed` patterns.
    """
    spans = [
        (detector.kind, *match.span())
        for detector in pattern_detectors
        for match in re.finditer(detector.pattern, text)
        if len(match[detector.group]) >= detector.min_length
    ]
    if entropy_spans := list(_find_high_entropy_spans(text, entropy_detectors)):
        covered_mask = bytearray(len(text))
        allowed_spans = [
            match.span() for pattern in allowed for match in re.finditer(pattern, text)
        ]
        for *_, start, end in [*spans, *allowed_spans]:
            covered_mask[start:end] = b"\1" * (end - start)
        for kind, start, end in entropy_spans:
            if 2 * covered_mask.count(1, start, end) <= end - start:
                spans.append((kind, start, end))
                covered_mask[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span[1])


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, updating the character counts incrementally."""
    # Entropy is log2(n) - sum(c * log2(c)) / n. The sum is kept in fixed point to avoid floating-point drift.
    scale = 1 << 40
    terms = [
        0,
        *(round(count * math.log2(count) * scale) for count in range(1, window + 1)),
    ]
    counts = Counter(candidate[: window - 1])
    total = sum(terms[count] for count in counts.values())
    for outgoing, incoming in zip(candidate, candidate[window - 1 :], strict=False):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield (terms[window] - total) / (window * scale)
        total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
        counts[outgoing] -= 1


def _find_high_entropy_spans(
    text: str, detectors: Sequence[EntropyDetector]
) -> Iterator[Span]:
    """Yield the spans covered by high-entropy windows. One pass over the text finds the runs for all detectors."""
    if not detectors:
        return
    min_length = min(detector.shortest for detector in detectors)
    for run in re.finditer(rf"(?<!\S)\S{{{min_length},}}", text):
        for detector in detectors:
            pattern = re.compile(f"[{detector.characters}]{{{detector.shortest},}}")
            for candidate in pattern.finditer(text, *run.span()):
                is_eligible = len(candidate[0]) >= detector.window or re.search(
                    detector.short_needs, candidate[0]
                )
                if is_eligible and re.search(detector.needs, candidate[0]):
                    yield from _merge_high_entropy_windows(candidate, detector)


def _merge_high_entropy_windows(
    candidate: re.Match, detector: EntropyDetector
) -> list[Span]:
    spans = []
    window = min(detector.window, len(candidate[0]))
    min_bits = detector.min_bits * (
        math.log(window, detector.window) if window < detector.window else 1
    )
    for start, entropy in enumerate(
        window_entropies(candidate[0], window), candidate.start()
    ):
        if entropy >= min_bits:
            span_start = spans.pop()[1] if spans and spans[-1][2] >= start else start
            spans.append((detector.kind, span_start, start + window))
    return spans
