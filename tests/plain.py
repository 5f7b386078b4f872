"""Scalar, pure-Python reference implementations of the lake's rules, used to verify Spark results."""

import base64
import json
import math
import re
import unicodedata

_DECIMAL_NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def b64(content) -> str:
    """Base64-encode bytes or text, serializing any other value to JSON first."""
    if not isinstance(content, str | bytes):
        content = json.dumps(content)
    return base64.b64encode(
        content.encode() if isinstance(content, str) else content
    ).decode()


def try_parse_json(text: str, expected_type: type):
    """Parse `text` as JSON, returning None if it is invalid or not of `expected_type`."""
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def decode_payload(data: str | None) -> tuple[str | None, dict | None]:
    """Decode a base64 JSON payload into (error type, object). Exactly one of the two is None."""
    value = data
    decoders = {
        "invalid_base64": base64.b64decode,
        "invalid_utf8": bytes.decode,
        "invalid_json": json.loads,
    }
    for error_type, decode in decoders.items():
        try:
            value = decode(value)
        except (TypeError, ValueError):
            return error_type, None
    return (None, value) if isinstance(value, dict) else ("not_an_object", None)


def price(value) -> float | None:
    if type(value) not in (int, float, str) or not _DECIMAL_NUMBER.fullmatch(
        str(value)
    ):
        return None
    number = float(str(value))
    return number if math.isfinite(number) else None


def text(value) -> str | None:
    return value if isinstance(value, str) else None


def report_fields(listing: dict) -> tuple:
    """Extract (laptop_id, company, opsys, price) from a listing."""
    laptop_id = listing.get("laptop_ID")
    is_int64 = type(laptop_id) is int and -(2**63) <= laptop_id < 2**63
    company = text(listing.get("Company"))
    opsys = text(listing.get("OpSys"))
    return (
        laptop_id if is_int64 else None,
        company,
        opsys,
        price(listing.get("Price_euros")),
    )


def fold(name: str) -> str:
    return unicodedata.normalize("NFC", name.strip(" ").lower())


def normalize_for_comparison(value):
    """Normalize a JSON value so that NaN equals NaN, while 1, 1.0 and true all differ."""
    if isinstance(value, dict):
        return {key: normalize_for_comparison(member) for key, member in value.items()}
    if isinstance(value, list):
        return [normalize_for_comparison(element) for element in value]
    return repr(value)
