"""Checksum and format validators that filter out false positives in secret detection."""

import base64
import binascii
import hashlib
import json
import re
import string
import zlib

# Base62, Base58 and Bech32 alphabets, and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(d) * len(alphabet) ** power
        for power, d in enumerate(digits[::-1])
    )


def ends_in_crc32(token: str) -> bool:
    """Check that the last six characters are the Base62 CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check that the last four decoded bytes are a prefix of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    decoded = value.to_bytes((value.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(token: str) -> bool:
    """Check the Bech32 checksum over the human-readable part (HRP) and the data part."""
    hrp, _, data = token.lower().rpartition("1")
    if not set(data) <= set(BECH32):
        return False
    values = [*(ord(c) >> 5 for c in hrp), 0, *(ord(c) & 31 for c in hrp)]
    checksum = 1
    for value in [*values, *map(BECH32.index, data)]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def has_signed_header(token: str) -> bool:
    """Check that the JWT header is a JSON object with an ``alg`` field."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def holds_key_material(block: str) -> bool:
    """Check that a PEM or PGP block contains a full line of Base64 that is not a placeholder."""
    match = re.search(r"(?:[A-Za-z0-9+/]{4}){15}", block)
    return match is not None and len(set(binascii.a2b_base64(match[0]))) > 3
