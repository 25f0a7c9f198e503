"""Rule-based secret detection and extraction of candidate spans for the model to score.

All spans are end-exclusive and measured in code points.
"""

import re
import string

# Finding kinds, in tie-break order for findings with the same start.
KINDS = ("assign", "access", "hex", "model")
MODEL_KIND = KINDS[-1]

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 8
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}

_CANDIDATE_VALUE_PATTERN = re.compile(
    r"""[:=]\x20*["']?([\w!#$%&*+^~-][\w!#$%&*+^~./-]{7,}=*)""", re.ASCII
)
_KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_.-"
_KEY_MASK = bytes(chr(byte) in _KEY_CHARACTERS for byte in range(256))
_MIN_RUN_MASK = b"\x01" * 16

Span = tuple[int, int]


def find_secrets_and_candidates(
    text: str,
) -> tuple[list[tuple[str, int, int]], list[Span]]:
    """Return rule findings as (kind, start, end) and candidate spans as (start, end).

    The rules match values of 8 or more characters assigned to a credential-like name, AWS access
    keys, and 32 or more lowercase hex digits. Candidates are all runs of 16 or more key characters,
    and all values of 8 or more characters after a colon or an equals sign.
    """
    spans = _find_long_runs(text)
    findings = [
        (kind, *match.span())
        for span in spans
        for kind, pattern in _KEY_PATTERNS.items()
        for match in pattern.finditer(text, *span)
    ]
    if ":" in text or "=" in text:
        value_spans = [match.span(2) for match in _ASSIGNMENT_PATTERN.finditer(text)]
        findings += [
            ("assign", a, b)
            for a, b in value_spans
            if b - a >= _MIN_ASSIGNED_VALUE_LENGTH
        ]
        spans += [match.span(1) for match in _CANDIDATE_VALUE_PATTERN.finditer(text)]
    trimmed_spans = {(a, a + len(text[a:b].rstrip("."))) for a, b in spans}
    return findings, sorted((a, b) for a, b in trimmed_spans if a < b)


def _find_long_runs(text: str) -> list[Span]:
    """Return the spans of 16 or more consecutive key characters.

    Searching a mask with one byte per code point is many times faster than a regex.
    """
    mask = text.encode("ascii", "replace").translate(_KEY_MASK) + b"\x00"
    runs, end = [], 0
    while (start := mask.find(_MIN_RUN_MASK, end)) >= 0:
        end = mask.index(0, start)
        runs.append((start, end))
    return runs
