"""Regex patterns for standard PII formats, and synthetic examples that also cover non-standard formats."""

from __future__ import annotations

import random
import string

import regex

from platewatch.llm.tagger import Span

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds do not affect what matches. They avoid retrying a long word or number from each of its characters.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_MARKERS = {"email": "@", "ip": string.digits, "card": string.digits, "phone": "+"}
# Minimum requirements shared by every format of a kind: an at sign, possibly obfuscated, or enough digits.
_PLAUSIBILITY_PATTERNS = {
    "email": regex.compile(r"\w ?(?:@|[\[(]at[\])]) ?\w"),
    "ip": regex.compile(r"(?:[0-9a-f]{1,4}[.:]){3}[0-9a-f]"),
    "card": regex.compile(r"(?:[0-9][ .-]?){12}"),
    "phone": regex.compile(r"(?:[0-9][ ().-]{0,2}){7}"),
}

# In these templates, 9 is a digit, N a number up to 255, X a hexadecimal digit, K an uppercase letter or digit,
# W a word, U a username, H a hostname and T a top-level domain.
_TEMPLATES = {
    "email": ("U@H.T", "U@H.T", "U@H.T", "U [at] W [dot] T", "U(at)H.T", "U[at]H.T"),
    "ip": ("N.N.N.N", "N.N.N.N", "N.N.N.N", "2XXX:XXX:XXXX:X:XX:XXXX:XXX:XXXX"),
    "card": (
        "9999999999999999",
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        *(
            "+9 (999) 999-9999",
            "+99 99 9999 9999",
            "+99999999999",
            "+99 9 99 99 99 99",
            "+9-999-999-9999",
        ),
        *("(999) 999-9999", "999-999-9999", "999.999.9999"),
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "9",
        "99",
        "N",
        "9999",
        "99999",
        "999999",
        "99999999",
        "(9999)",
        "9999-9999",
        "N-N",
        "N, N, N",
        "N N",
        "+N",
    ),
    *(
        "N%",
        "9999-99-99",
        "99.99.9999",
        "99/99/9999",
        "99:99",
        "99:99:99",
        "9.9",
        "v9.N.9",
        "9.9.9",
        "$9,999.99",
    ),
    *(
        "999 999",
        "X" * 8,
        "X" * 18,
        "X" * 32,
        "X" * 40,
        "K" * 20,
        "XXXXXXXX-XXXX-XXXX",
        f'W = "{"X" * 40}"',
    ),
    *(
        f"W={'X' * 18}",
        "@U",
        "W @ W",
        "W@@@",
        "U",
        "H.T",
        "https://H.T/W/N",
        "W.W",
        "W-W",
        "[W]",
        "[N]",
    ),
    *("(W)", "W at W", "KK-KK 9.9"),
)


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_valid(kind: str, match: str, check_sums: bool) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))
    digits = [int(character) for character in match if character.isdigit()]
    if kind == "card":
        return 14 <= len(digits) <= 19 and (not check_sums or _passes_luhn(digits))
    return kind == "email" or 10 <= len(digits) <= 15


def is_plausible(span: Span, text: str) -> bool:
    """Return whether a span meets the minimum requirements for its kind. Unknown kinds always pass."""
    return span.kind not in _PLAUSIBILITY_PATTERNS or bool(
        _PLAUSIBILITY_PATTERNS[span.kind].search(text, span.start, span.end)
    )


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, preserving the input order of ties."""
    return sorted(spans, key=lambda span: span.start)


def pattern_spans(text: str, check_sums: bool = True) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by start and then kind."""
    return sort_spans(
        [
            Span(kind, *match.span())
            for kind in KINDS
            if any(marker in text for marker in _MARKERS[kind])
            for match in _PATTERNS[kind].finditer(text)
            if _is_valid(kind, match[0], check_sums)
        ]
    )


def generate_synthetic_item(
    rng: random.Random, vocabulary: list[str]
) -> tuple[str, str | None]:
    """Return a synthetic PII value and its kind, or a hard negative and ``None``."""

    def render_template(template: str) -> str:
        return "".join(
            generators[character]() if character in generators else character
            for character in template
        )

    def generate_word() -> str:
        if vocabulary and rng.random() < 0.5:
            return rng.choice(vocabulary)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))

    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "X": lambda: rng.choice("0123456789abcdef"),
        "K": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "W": generate_word,
        "U": lambda: render_template(
            rng.choice(("W", "W.W", "W_W", "WN", "W.N", "W-W", "W+W"))
        ),
        "H": lambda: render_template(rng.choice(("W", "W", "W.W", "W9.W", "W-W"))),
        "T": lambda: render_template(rng.choice(("com", "org", "net", "co.uk", "W"))),
    }
    kind = rng.choice((*KINDS, "email", None, None, None, None))
    return (
        render_template(
            rng.choice(_TEMPLATES[kind] if kind else _HARD_NEGATIVE_TEMPLATES)
        ),
        kind,
    )
