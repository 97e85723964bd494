"""Structural validation of credential formats. Each detector returns the credential type, or None."""

import base64
import json
import re
import string
import zlib

_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DEPTH = 8

# One-letter code for each DER tag in a structure string; any other tag is "?".
_TAG_LETTERS = {0x02: "i", 0x03: "b", 0x04: "s", 0x05: "n", 0x06: "o", _SEQUENCE: "q"}
# DER structure patterns for private keys: PKCS #1, the OpenSSL DSA layout, SEC 1, PKCS #8 and encrypted PKCS #8.
_PRIVATE_KEY_DER_PATTERNS = {
    "rsa_private_key": r"q\([01][01i]{8}(q\(.*\))?\)",
    "dsa_private_key": r"q\(0i{5}\)",
    "ec_private_key": r"q\(1s(\?\(.*\))?\)",
    "pkcs8_private_key": r"q\([01]q\(o.*\)s(\?.*)?\)",
    "encrypted_private_key": r"q\(q\(oq\(.*\)\)s\)",
}
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature sizes in bytes by JSON Web Signature algorithm; RSA signatures are as long as the key.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding, returning empty bytes if it is malformed."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def _parse_der_structure(data: bytes, depth: int = 0) -> str:
    """Return the nested DER structure as a string such as ``q(0iii)``. Values must fill their parent exactly."""
    codes, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            offset, length = offset + length - 0x80, int.from_bytes(
                data[offset : offset + length - 0x80]
            )
        content = data[offset : offset + length]
        offset += length
        if offset > len(data) or depth > _MAX_DEPTH:
            raise ValueError("A value runs past its parent")
        code = _TAG_LETTERS.get(tag, "?")
        if tag & _CONSTRUCTED:
            code += f"({_parse_der_structure(content, depth + 1)})"
        codes.append(
            str(content[0]) if code == "i" and content in (b"\0", b"\1") else code
        )
    return "".join(codes)


def _detect_der_key(data: bytes) -> str | None:
    try:
        structure = _parse_der_structure(data)
    except ValueError:
        return None
    return next(
        (
            kind
            for kind, pattern in _PRIVATE_KEY_DER_PATTERNS.items()
            if re.fullmatch(pattern, structure)
        ),
        None,
    )


def _detect_openssh_key(data: bytes) -> str | None:
    """Check for three length-prefixed strings, a key count of one, the public key and the padded private section."""
    offset = len(_OPENSSH_MAGIC)
    for _ in range(3):
        offset += 4 + int.from_bytes(data[offset : offset + 4])
    num_keys = int.from_bytes(data[offset : offset + 4])
    offset += 8 + int.from_bytes(data[offset + 4 : offset + 8])
    private_length = int.from_bytes(data[offset : offset + 4])
    auth_tag_length = len(data) - (offset + 4 + private_length)
    has_valid_lengths = (
        private_length > 0 and private_length % 8 == 0 and auth_tag_length in (0, 16)
    )
    return "openssh_private_key" if num_keys == 1 and has_valid_lengths else None


def _detect_pgp_key(data: bytes) -> str | None:
    """Check for a secret-key packet with a length consistent with the data and a known version."""
    if data[0] == 0xC5:
        offset, length = (
            (2, data[1]) if data[1] < 192 else (3, (data[1] - 192 << 8) + data[2] + 192)
        )
    else:
        offset = 2 + (data[0] & 1)
        length = int.from_bytes(data[1:offset])
    next_tag = data[offset + length : offset + length + 1]
    has_valid_length = (
        offset + length == len(data)
        or next_tag
        and next_tag[0] in (0x88, 0x89, 0xB4, 0xC2, 0xCD)
    )
    return "pgp_private_key" if has_valid_length and data[offset] in (4, 5, 6) else None


def detect_private_key(data: bytes) -> str | None:
    """Return the type of private key the bytes encode. Public keys, certificates and truncated keys return None."""
    if len(data) < 32:
        return None
    if data.startswith(_OPENSSH_MAGIC):
        return _detect_openssh_key(data)
    if data[0] in (0x94, 0x95, 0xC5):
        return _detect_pgp_key(data)
    return _detect_der_key(data) if data[0] == _SEQUENCE else None


def detect_jwt(token: str) -> str | None:
    """Detect a JSON Web Token whose signature length matches its header's algorithm, or an encrypted token (JWE)."""
    header, *parts = map(decode_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return None
    if not isinstance(fields, dict) or not isinstance(
        algorithm := fields.get("alg"), str
    ):
        return None
    if len(parts) == 4:
        return "jwe" if "enc" in fields and all(parts[1:]) else None
    return "jwt" if len(parts[-1]) in _SIGNATURE_BYTES.get(algorithm, ()) else None


def detect_basic_auth(data: bytes) -> str | None:
    """Detect HTTP Basic authentication credentials in ``user:password`` form."""
    return "basic_auth" if re.fullmatch(rb"[\w.@+-]+:[\x20-\x7e]+", data) else None


def detect_github_token(token: str) -> str | None:
    """Detect a GitHub token: a prefix, 30 random characters and their base62-encoded CRC-32 checksum."""
    body, encoded_checksum = token[4:-6], token[-6:]
    checksum = sum(
        _BASE62.index(digit) * 62**exponent
        for exponent, digit in enumerate(reversed(encoded_checksum))
    )
    return "github_token" if checksum == zlib.crc32(body.encode()) else None
