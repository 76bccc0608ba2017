"""Structural validation of private keys and signed tokens, to rule out false positives."""

import base64
import json
import re

# Map DER tags to letters so that a structure's layout can be matched with a regex.
_TAG_LETTERS = {
    0x02: "i",
    0x04: "o",
    0x06: "d",
    0x30: "s",
    0xA0: "x",
    0xA1: "x",
    0x81: "x",
}
_OPENSSH_MAGIC = b"openssh-key-v1\0"


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes if decoding fails."""
    try:
        return base64.b64decode(text.rstrip("=") + "==", altchars="-_")
    except ValueError:
        return b""


def is_private_key(data: bytes) -> bool:
    """Check whether the bytes are exactly one private key in DER or OpenSSH format."""
    return _is_der_key(data) or _is_openssh_key(data)


def is_signed_token(token: str) -> bool:
    """Check for the structure of a signed JWT: a JSON header naming an algorithm, a payload and a signature."""
    header, payload, signature = map(decode_base64, token.split("."))
    try:
        algorithm = json.loads(header)["alg"]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return (
        isinstance(algorithm, str)
        and algorithm.lower() != "none"
        and bool(payload)
        and len(signature) >= 16
    )


def _is_der_key(data: bytes) -> bool:
    outer_layout, outer_fields = _parse_der_elements(data)
    if outer_layout != "s":
        return False
    layout, fields = _parse_der_elements(outer_fields[0])
    if layout == "so":
        # Encrypted PKCS #8: an encryption scheme with its parameters, followed by the ciphertext.
        return _parse_der_elements(fields[0])[0] == "ds"
    if not layout.startswith("i") or fields[0] not in (b"\0", b"\1"):
        return False
    if re.fullmatch("isox*", layout):
        # PKCS #8: a version, an algorithm, and the key as one nested element.
        return _parse_der_elements(fields[1])[0].startswith(
            "d"
        ) and _parse_der_elements(fields[2])[0] in ("s", "o", "i")
    # A version followed by RSA key integers (PKCS #1), DSA key integers, or an EC private key (SEC 1).
    return bool(re.fullmatch("i{9}s?|i{6}|iox{0,2}", layout))


def _parse_der_elements(data: bytes) -> tuple[str, list[bytes]]:
    """Parse DER elements into tag letters and contents. Both are empty unless the elements span the input exactly."""
    tag_letters, contents, offset = [], [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            num_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + num_length_bytes], "big")
            offset += num_length_bytes
        tag_letters.append(_TAG_LETTERS.get(tag, "?"))
        contents.append(data[offset : offset + length])
        offset += length
    return ("".join(tag_letters), contents) if offset == len(data) else ("", [])


def _is_openssh_key(data: bytes) -> bool:
    """Check the layout: cipher, KDF, KDF options, key count of 1, public and private keys, optional 16-byte tag."""
    if not data.startswith(_OPENSSH_MAGIC):
        return False
    count_offset = _skip_strings(data, len(_OPENSSH_MAGIC), 3)
    end = _skip_strings(data, count_offset + 4, 2)
    return data[count_offset : count_offset + 4] == b"\0\0\0\1" and len(data) - end in (
        0,
        16,
    )


def _skip_strings(data: bytes, offset: int, count: int) -> int:
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
    return offset
