"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import string
import zlib

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import bag, write_dataset
from touchline.llm.queries import secret_report
from touchline.llm.secrets import BASE_PATTERNS, find_secrets, redact_secrets, scan_text

RANDOM_BYTES = random.Random(2).randbytes(400)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(label: str, data: bytes, headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{base64.encodebytes(data).decode()}-----END {label}-----"


def make_jwt(header: object, *parts: bytes) -> str:
    segments = [json.dumps(header).encode(), *parts]
    return ".".join(
        base64.urlsafe_b64encode(segment).decode().rstrip("=") for segment in segments
    )


def length_prefixed(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def make_github_token(body: str) -> str:
    digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return f"ghp_{body}" + "".join(
        digits[zlib.crc32(body.encode()) // 62**power % 62]
        for power in range(5, -1, -1)
    )


RSA = encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, RANDOM_BYTES[:64])] * 8)
ALGORITHM = encode_der(0x30, encode_der(6, RANDOM_BYTES[:9]), encode_der(5))
OPENSSH = (
    b"openssh-key-v1\0"
    + length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + length_prefixed(RANDOM_BYTES[:51], RANDOM_BYTES[:136])
)

TRUE_POSITIVES = [
    ("rsa_private_key", encode_pem("RSA PRIVATE KEY", RSA)),
    ("rsa_private_key", encode_pem("RSA PRIVATE KEY", RSA).replace("\n", "\\n")),
    ("rsa_private_key", encode_base64(RSA)),
    ("rsa_private_key", RSA.hex().upper()),
    (
        "dsa_private_key",
        encode_base64(
            encode_der(
                0x30, encode_der(2, b"\0"), *[encode_der(2, RANDOM_BYTES[:40])] * 5
            )
        ),
    ),
    (
        "pkcs8_private_key",
        encode_pem(
            "PRIVATE KEY",
            encode_der(0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, RSA)),
        ),
    ),
    (
        "ec_private_key",
        encode_base64(
            encode_der(
                0x30,
                encode_der(2, b"\1"),
                encode_der(4, RANDOM_BYTES[:32]),
                encode_der(0xA0, encode_der(6, RANDOM_BYTES[:8])),
            )
        ),
    ),
    (
        "encrypted_private_key",
        encode_base64(
            encode_der(
                0x30,
                encode_der(0x30, encode_der(6, RANDOM_BYTES[:9]), ALGORITHM),
                encode_der(4, RANDOM_BYTES),
            )
        ),
    ),
    (
        "encrypted_private_key",
        encode_pem(
            "RSA PRIVATE KEY",
            RANDOM_BYTES,
            "Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-CBC,00\n\n",
        ),
    ),
    ("openssh_private_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH)),
    (
        "pgp_private_key",
        encode_pem(
            "PGP PRIVATE KEY BLOCK",
            b"\x95\x01\x00\x04" + RANDOM_BYTES[:255] + b"\xb4\x01a",
            "\n",
        ),
    ),
    ("jwt", make_jwt({"alg": "HS256"}, b'{"sub": 1}', RANDOM_BYTES[:32])),
    ("jwt", make_jwt({"alg": "RS256"}, b'{"sub": 1}', RANDOM_BYTES[:256])),
    (
        "jwe",
        make_jwt(
            {"alg": "dir", "enc": "A128GCM"},
            b"",
            RANDOM_BYTES[:12],
            RANDOM_BYTES[:40],
            RANDOM_BYTES[:16],
        ),
    ),
    ("github_token", make_github_token("MadeUp" * 5)),
    ("encoded_assign", encode_base64(b"the password = made-up-value")),
    (
        "encoded_rsa_private_key",
        encode_base64(
            encode_base64(encode_pem("RSA PRIVATE KEY", RSA).encode()).encode()
        ),
    ),
]
LOOKALIKES = [
    encode_pem("RSA PRIVATE KEY", RSA[:-1]),
    encode_pem("RSA PRIVATE KEY", RSA[:8] + b"\x41" + RSA[9:]),
    encode_pem("RSA PRIVATE KEY", RANDOM_BYTES),
    encode_pem("OPENSSH PRIVATE KEY", OPENSSH[:-8]),
    encode_pem("PUBLIC KEY", encode_der(0x30, ALGORITHM, encode_der(3, RANDOM_BYTES))),
    "-----BEGIN PRIVATE KEY-----\nyour key goes here…\n-----END PRIVATE KEY-----",
    make_jwt({"alg": "HS256"}, b"{}", RANDOM_BYTES[:31]),
    make_jwt({"alg": ["HS256"]}, b"{}", RANDOM_BYTES[:32]),
    make_jwt({"typ": "JWT"}, b"{}", RANDOM_BYTES[:32]),
    make_github_token("MadeUp" * 5).replace("Made", "Fade", 1),
    encode_base64(RANDOM_BYTES),
    encode_base64(b"an ordinary sentence that was merely encoded"),
]


def find_non_base_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in scan_text(text)
        if kind not in BASE_PATTERNS
    ]


@pytest.mark.parametrize(
    "kind, secret", TRUE_POSITIVES, ids=[kind for kind, _ in TRUE_POSITIVES]
)
def test_detects_well_formed_credentials(kind, secret):
    assert find_non_base_secrets(f"é😀 {secret} after") == [(kind, secret)]


def test_lookalikes_are_not_reported():
    assert not [text for text in LOOKALIKES if find_non_base_secrets(text)]


def test_basic_auth_requires_username_and_password():
    credentials = encode_base64(b"ann:made-up")
    assert find_non_base_secrets(
        f"Authorization: Basic {credentials}, but basic knowledge"
    ) == [("basic_auth", credentials)]


def test_prefilter_has_no_false_negatives(spark):
    adversarial_texts = [
        "-----BEGIN A-----" * 20_000,
        "eyJ" * 100_000,
        "token" + " " * 300_000,
        "30" * 200_000,
    ]
    rows = list(
        enumerate(
            [secret for _, secret in TRUE_POSITIVES]
            + LOOKALIKES
            + EDGE_CASE_TEXTS
            + adversarial_texts
        )
    )
    actual = {
        row.doc_id: list(map(tuple, row.secrets))
        for row in find_secrets(documents(spark, rows)).collect()
    }
    assert actual == {doc_id: scan_text(text or "") for doc_id, text in rows}


def test_secret_report_matches_regex_reference(spark, tmp_path):
    parts = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "é😀",
        "AKIA",
        "B2" * 4,
        "ab" * 6,
        "x.y",
        "\n",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)] + [
        "token=" + "a" * 24,
        "token=AKIA" + "B" * 16,
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[0]), (0, texts[0])]
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assign_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc_id, text in rows:
        spans = [
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, (pattern, group, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        findings = ",".join(span for *_, span in sorted(spans))
        counts = (findings.count(kind) for kind in rules)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(findings.encode()).hexdigest(),
                findings,
                0,
            )
        )
    assert bag(
        secret_report(spark, write_dataset(tmp_path, documents=documents(spark, rows)))
    ) == bag(expected)


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark):
    secret_text = f"é token = \"{'ab' * 20}\" and {encode_base64(RSA)}."
    clean_rows = list(enumerate(EDGE_CASE_TEXTS + LOOKALIKES, 2))
    docs = documents(
        spark, [(1, secret_text), (1, secret_text), (None, secret_text), *clean_rows]
    )
    redacted = 'é token = "<SECRET>" and <SECRET>.'
    assert redact_secrets(docs).columns == docs.columns
    assert bag(redact_secrets(docs)["doc_id", "text"]) == bag(
        [(1, redacted), (1, redacted), (None, redacted), *clean_rows]
    )


def test_empty_corpus(spark):
    assert (
        find_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )
