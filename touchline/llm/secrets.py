"""Secret scanning with structural validation.

Three *base* patterns report anything that looks like a secret. Other, encoded candidates are reported only if they
decode to a private key, a signed token, login credentials or a nested secret. The scan is a single pass with no
shuffle: a vectorised regex prefilters each batch, and only the matching texts are scanned individually.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import key_formats
from touchline.llm.documents import normalise_text
from touchline.llm.key_formats import decode_base64
from touchline.llm.tasks import Columns, map_texts, ship_library

# Maps each kind to (pattern, minimum secret length in characters). The last capture group is the secret.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Maximum number of base64 or hex layers to decode when searching for a nested secret.
_MAX_DECODE_DEPTH = 3
_SECRET_TYPE = "struct<kind: string, start: int, end: int, value_start: int>"


class Secret(NamedTuple):
    """A finding spanning the code point offsets ``start`` (inclusive) to ``end`` (exclusive).

    The secret value begins at ``value_start``, which follows the name in an assignment and otherwise equals ``start``.
    """

    kind: str
    start: int
    end: int
    value_start: int


def _detect_decoded_secret(data: bytes, depth: int) -> str | None:
    """Return the kind of private key or nested text secret in the decoded bytes, or None if there is none."""
    if kind := key_formats.detect_private_key(data):
        return kind
    if depth < _MAX_DECODE_DEPTH and data.isascii():
        nested_kinds = (
            secret.kind
            for secret in scan_text(data.decode(), depth + 1)
            if secret.kind != "hex"
        )
        return next(
            (f"encoded_{kind.removeprefix('encoded_')}" for kind in nested_kinds), None
        )
    return None


def _detect_armoured_key(block: str) -> str | None:
    """Detect a private key in a PEM or OpenPGP block.

    JSON-escaped line breaks are supported. Header and checksum lines are skipped.
    """
    lines = re.split(r"[\r\n]|\\[rn]", block.split("-----")[2])
    body = "".join(
        line
        for line in lines
        if ":" not in line and not re.fullmatch(r"\s*=\S{4}\s*", line)
    )
    data = decode_base64(re.sub(r"[\s\"',\\]", "", body))
    if "DEK-Info:" in block and len(data) >= 32 and len(data) % 8 == 0:
        return "encrypted_private_key"
    return key_formats.detect_private_key(data)


# Maps each candidate pattern to a validator that takes the matched text and the current decode depth.
_CANDIDATE_VALIDATORS: dict[str, Callable[[str, int], str | None]] = {
    r"(-----BEGIN [A-Z0-9 ]+-----[^-]*(?:-[^-]+)*-----END [A-Z0-9 ]+-----)": lambda block, _: _detect_armoured_key(
        block
    ),
    r"(?:^|[^\w-])(eyJ[\w-]+\.[\w-]*\.[\w-]+(?:\.[\w-]+\.[\w-]+)?)": lambda token, _: key_formats.detect_jwt(
        token
    ),
    r"(?i:basic) ([A-Za-z0-9+/]{8,}=*)": lambda credentials, _: key_formats.detect_basic_auth(
        decode_base64(credentials)
    ),
    r"(gh[pousr]_[A-Za-z0-9]{36})": lambda token, _: key_formats.detect_github_token(
        token
    ),
    r"([0-9A-Fa-f]{32,})": lambda digits, depth: _detect_decoded_secret(
        bytes.fromhex(digits[: len(digits) & ~1]), depth
    ),
    r"([\w+/-]{32,}=*)": lambda blob, depth: _detect_decoded_secret(
        decode_base64(blob), depth
    ),
}
_ANY_PATTERN = "|".join(
    [*(pattern for pattern, _ in BASE_PATTERNS.values()), *_CANDIDATE_VALIDATORS]
)


def scan_text(text: str, depth: int = 0) -> list[Secret]:
    """Return all findings in a text, sorted by start offset. On ties, base kinds come first, in definition order."""
    findings = [
        Secret(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    validated_mask = bytearray(len(text))
    for pattern, validate in _CANDIDATE_VALIDATORS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if not validated_mask[start] and (kind := validate(match[1], depth)):
                validated_mask[start:end] = b"\1" * (end - start)
                findings.append(Secret(kind, start, end, start))
    return sorted(findings, key=lambda secret: secret.start)


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _ANY_PATTERN)
    ).to_pylist():
        yield row, texts[row].as_py()


def _scan_batch(docs: pa.RecordBatch) -> Columns:
    findings = {row: scan_text(text) for row, text in _prefilter_texts(docs["text"])}
    return [docs["doc_id"], [findings.get(row, []) for row in range(len(docs))]]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Scan each row and return ``doc_id`` and ``secrets``, an array of ``Secret`` structs in ``scan_text`` order.

    Secret values are not returned. A null or empty text has no findings. Rows are scanned independently and without
    truncation, including those with a null or duplicate id. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), normalise_text().alias("text"))
    return map_texts(
        texts, _scan_batch, f"doc_id bigint, secrets array<{_SECRET_TYPE}>"
    )


def _redact_text(text: str, mask: str) -> str | None:
    parts, cursor = [], 0
    for start, end in sorted(
        (secret.value_start, secret.end) for secret in scan_text(text)
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _redact_or_null(text: Column, mask: str) -> Column:
    """Return the redacted text, or null if it has no secrets, to avoid sending unchanged text back to the JVM."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = {
            row: _redact_text(candidate, mask)
            for row, candidate in _prefilter_texts(texts)
        }
        return pa.array(map(redacted.get, range(len(texts))), pa.string())

    return redact(text)


def redact_secrets(docs: DataFrame, mask: str = "<SECRET>") -> DataFrame:
    """Replace each secret value reported by ``find_secrets`` with ``mask``, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts with no findings are left unchanged.
    """
    ship_library(docs.sparkSession)
    return docs.withColumn(
        "text", F.coalesce(_redact_or_null(normalise_text(), mask), "text")
    )
