"""Detect and redact credentials.

A single Aho-Corasick pass finds the keywords for all secret kinds. Each kind's regex is then tried only at its keyword
positions, and a match is reported only if it passes validation, using the embedded checksum if the format has one.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tieout.functions.columns import column
from tieout.llm.batches import make_text_udf

# Alphabets used to encode token checksums.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")

_HEX_MASK_TABLE = bytes(chr(byte) in "0123456789abcdef" for byte in range(256))


@dataclass(frozen=True)
class SecretKind:
    """A detection rule for one secret format. ``pattern`` must start with one of the lowercase ``keywords``, any case.

    A bare hexadecimal key has no keyword, so it is tried at the start of each run of at least ``hex_digits`` hex digits.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    hex_digits: int = 0


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], BASE62)


def _has_double_sha256(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _has_luhn_digit(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match["number"]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_mod_97(match: re.Match) -> bool:
    iban = match["number"].replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


# Formats identified by pattern and length alone.
GENERIC_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretKind(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretKind("hex", (), r"[0-9a-f]+", hex_digits=24),
)

# Published formats: code hosting and package registry tokens, wallet keys, payment cards, IBANs and PEM keys.
PUBLISHED_KINDS = (
    SecretKind(
        "registry_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})",
        _has_crc32,
    ),
    SecretKind(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{BASE58}]{{107}}",
        _has_double_sha256,
    ),
    SecretKind(
        "card",
        ("card", "visa", "amex"),
        r"(?i)(?:card|visa|amex)\D{1,16}(?P<number>[2-6](?:[ -]?\d){12,18})(?!\d)",
        _has_luhn_digit,
    ),
    SecretKind(
        "iban",
        ("iban",),
        r"(?i:iban)\W{1,4}(?P<number>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _has_mod_97,
    ),
    SecretKind(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN (?P<label>[A-Z ]{0,20}PRIVATE KEY)-----(?:[^-]|-(?!-))++-----END (?P=label)-----",
    ),
)
DEFAULT_KINDS = GENERIC_KINDS + PUBLISHED_KINDS


def find_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretKind] = DEFAULT_KINDS,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, sorted by start and then by order in ``kinds``.

    Offsets are zero-based code points, ``end`` is exclusive, and each span covers the whole match including the keyword.
    Matches of the same kind are leftmost and non-overlapping; matches of different kinds may overlap. A null text has
    no secrets. Does not trigger a shuffle.
    """
    spans_udf = make_text_udf(
        partial(_make_span_finder, tuple(kinds)),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("secrets", spans_udf(column(text_column)))


def redact_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretKind] = DEFAULT_KINDS,
    *,
    text_column: str = "text",
    length_column: str | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping or adjacent spans.

    Null texts and texts without secrets are unchanged. For redacted rows, ``length_column`` is set to the new length in
    code points, if that column exists.
    """
    redacted = make_text_udf(
        partial(_make_redactor, tuple(kinds), placeholder), "string"
    )(column(text_column))
    updates = {text_column: redacted, length_column: F.length(redacted)}
    columns_to_update = [text_column, *({length_column} & set(docs.columns))]
    return docs.withColumns(
        {name: coalesce(updates[name], column(name)) for name in columns_to_update}
    )


class _SecretScanner:
    def __init__(self, kinds: Sequence[SecretKind]):
        self.kinds = kinds
        self.patterns = [re.compile(kind.pattern, re.ASCII) for kind in kinds]
        self.automaton = ahocorasick.Automaton()
        for keyword in {keyword for kind in kinds for keyword in kind.keywords}:
            kind_indices = [
                kind_idx
                for kind_idx, kind in enumerate(kinds)
                if keyword in kind.keywords
            ]
            self.automaton.add_word(keyword, (len(keyword), kind_indices))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches = []
        for kind_idx, starts in self._anchors(text).items():
            last_end = 0
            for start in sorted(starts):
                if start >= last_end and (
                    match := self.patterns[kind_idx].match(text, start)
                ):
                    last_end = match.end()
                    if self.kinds[kind_idx].accepts(match):
                        matches.append((start, kind_idx, last_end))
        return [
            (self.kinds[kind_idx].name, start, end)
            for start, kind_idx, end in sorted(matches)
        ]

    def _anchors(self, text: str) -> dict[int, list[int]]:
        # Encode one byte per code point so that byte offsets match offsets in the original text.
        ascii_bytes = text.encode("ascii", "replace")
        anchors = defaultdict(list)
        for end_idx, (length, kind_indices) in (
            self.automaton.iter(ascii_bytes.lower().decode())
            if len(self.automaton)
            else ()
        ):
            for kind_idx in kind_indices:
                anchors[kind_idx].append(end_idx + 1 - length)
        for kind_idx, kind in enumerate(self.kinds):
            if kind.hex_digits:
                anchors[kind_idx].extend(
                    _find_long_runs(
                        ascii_bytes.translate(_HEX_MASK_TABLE) + b"\0", kind.hex_digits
                    )
                )
        return anchors


def _find_long_runs(mask: bytes, min_length: int) -> Iterator[int]:
    start = mask.find(b"\1" * min_length)
    while start >= 0:
        yield start
        start = mask.find(b"\1" * min_length, mask.index(0, start))


def _make_span_finder(kinds: Sequence[SecretKind]):
    scanner = _SecretScanner(kinds)
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )
    return lambda texts: pa.array(
        [scanner.spans(text) for text in texts.to_pylist()], spans_type
    )


def _make_redactor(kinds: Sequence[SecretKind], placeholder: str):
    scanner = _SecretScanner(kinds)

    def redact(text: str) -> str | None:
        """Return the redacted text, or None if it has no secrets, to avoid sending unchanged text back to the JVM."""
        clean_parts, last_end = [], 0
        for _, start, end in scanner.spans(text):
            if start > last_end or not clean_parts:
                clean_parts.append(text[last_end:start])
            last_end = max(last_end, end)
        return (
            placeholder.join([*clean_parts, text[last_end:]]) if clean_parts else None
        )

    return lambda texts: pa.array(
        [redact(text) for text in texts.to_pylist()], pa.string()
    )
