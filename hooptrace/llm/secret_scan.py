"""Secret detection using known credential formats and per-character-class entropy thresholds."""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from hooptrace.llm.batches import map_values, text_bytes


class Span(NamedTuple):
    """A detected secret, as a half-open range of code point offsets into the text."""

    kind: str
    start: int
    end: int


class Format(NamedTuple):
    """A known secret format. The last group captures the secret, of at least ``min_length``."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """An alphabet with its sliding ``window`` size and entropy threshold in bits per character."""

    characters: str
    window: int
    min_bits: float


# Values assigned to credential keywords, cloud access key IDs, and long hexadecimal strings.
FORMATS = (
    Format(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Format("access", r"AKIA[A-Z0-9]+", 18),
    Format("hex", r"[0-9a-f]{16,}", 16),
)

# Hexadecimal, uppercase base36, and base64. The thresholds detect 90% of random 20-character
# windows and over 99% of 16-character ones, because the shortest keys contain only one window.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", window=16, min_bits=2.6),
    CharacterClass("0-9A-Z", window=16, min_bits=3.05),
    CharacterClass(r"0-9A-Za-z+/_\-", window=16, min_bits=3.3),
    CharacterClass("0-9a-fA-F", window=20, min_bits=3.0),
    CharacterClass("0-9A-Z", window=20, min_bits=3.55),
    CharacterClass(r"0-9A-Za-z+/_\-", window=20, min_bits=3.8),
)

# Common high-entropy false positives: UUIDs, numbers, single words, identifiers and paths made of
# words, sequential characters, placeholders, and Subresource Integrity hashes.
ALLOW_LIST = (
    r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    r"[0-9+/_-]+",
    r"[/_-]*+(([A-Z]?[a-z]++|[A-Z]++)?[0-9]{0,8}+([/_-]++|$))++",
    r"[a-z]*+([A-Z]{1,5}+[a-z]{2,}+)++[0-9]{0,4}",
    r"(?i:.*(abcdefgh|01234567|example|placeholder).*)",
    r"sha(256|384|512)-.*",
)

ENTROPY = "entropy"


def iter_window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over ``text``.

    The entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. Each step
    updates two counts, so it takes constant time regardless of window size.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts, total = Counter(), 0.0

    def update_count(character: str, delta: int) -> float:
        counts[character] += delta
        return terms[counts[character]] - terms[counts[character] - delta]

    for index, character in enumerate(text):
        if index >= window:
            total += update_count(text[index - window], -1)
        total += update_count(character, +1)
        if index >= window - 1:
            yield (terms[window] - total) / window


@dataclass(frozen=True)
class Scanner:
    """Configurable secret scanner. The allowlist applies only to entropy-based findings.

    With ``whole_matches``, a known format's span covers the full regex match, such as the name
    before an assigned value. Otherwise it covers only the secret, which suits redaction.
    """

    formats: Sequence[Format] = FORMATS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: str) -> list[Span]:
        """Return findings sorted by start offset, then by format order, with ``entropy`` last.

        High-entropy spans fully covered by known-format matches are omitted.
        """
        format_spans = list(self._known(text))
        covered = _merged(span[1:] for span in format_spans)
        entropy_spans = []
        for start, end in _merged(self._random_stretches(text)):
            prev_index = bisect_right(covered, (start, math.inf)) - 1
            if prev_index < 0 or covered[prev_index][1] < end:
                entropy_spans.append(Span(ENTROPY, start, end))
        return sorted(format_spans + entropy_spans, key=lambda span: span.start)

    def _known(self, text: str) -> Iterator[Span]:
        for kind, pattern, min_length in self.formats:
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(match.re.groups)
                if end - start >= min_length:
                    yield Span(
                        kind, *(match.span() if self.whole_matches else (start, end))
                    )

    def _random_stretches(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield high-entropy spans, merging windows incrementally to limit memory on long blobs."""
        for candidate in self._candidates(text):
            for characters, window, min_bits in self.classes:
                run_pattern = re.compile(f"[{characters}]{{{window},}}")
                for run in run_pattern.finditer(text, *candidate.span()):
                    entropies = enumerate(
                        iter_window_entropies(run[0], window), run.start()
                    )
                    yield from _merge_sorted_spans(
                        (pos, pos + window)
                        for pos, bits in entropies
                        if bits >= min_bits
                    )

    def _candidates(self, text: str) -> Iterator[re.Match]:
        """Yield maximal runs over the combined alphabet, skipping full allowlist matches."""
        if not self.classes:
            return
        alphabet = (
            "[" + "".join(char_class.characters for char_class in self.classes) + "]"
        )
        min_window = min(char_class.window for char_class in self.classes)
        for match in re.finditer(f"(?<!{alphabet}){alphabet}{{{min_window},}}", text):
            if not any(re.fullmatch(pattern, match[0]) for pattern in self.allow_list):
                yield match


def find_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a ``secrets`` array of (kind, start, end) structs per row.

    Each row is scanned in full and independently, so document IDs and duplicates have no effect.
    Null text yields no findings. A ``keep`` column named ``secrets`` is overwritten.
    """

    def scan_batch(texts: list[bytes]) -> list[tuple]:
        return [(scanner.spans(text.decode(errors="replace")),) for text in texts]

    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return map_values(docs, text_bytes(), lambda: scan_batch, schema, keep)


def redact_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each merged span of secrets with ``mask``. Null text becomes an empty string."""

    def redact(text: str) -> str:
        merged_spans = _merged(span[1:] for span in scanner.spans(text))
        boundaries = [
            0,
            *(offset for span in merged_spans for offset in span),
            len(text),
        ]
        return mask.join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    def redact_batch(texts: list[bytes]) -> list[tuple]:
        return [(redact(text.decode(errors="replace")),) for text in texts]

    return map_values(
        docs, text_bytes(), lambda: redact_batch, "text string", docs.columns
    )


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge any that overlap or are adjacent."""
    return _merge_sorted_spans(sorted(spans))


def _merge_sorted_spans(
    sorted_spans: Iterable[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans that are already sorted by start offset."""
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
