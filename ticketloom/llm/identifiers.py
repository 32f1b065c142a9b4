"""Extract candidate identifiers and their context words from a text. All searches run in linear time."""

from collections.abc import Iterator

import regex

# Identifier formats that are PII regardless of context. `(*SKIP)` avoids rescanning a run that just failed to match.
_REGEX_BY_KIND = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
BASE_KINDS = tuple(_REGEX_BY_KIND)

# Every identifier contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(](?i:at)[\])]"

_DELIMITERS = r"""\s,;!?"'<>=\[\]{}|"""
_CANDIDATE = regex.compile(
    rf"""
    (?<![^{_DELIMITERS}]) (?:\p{{L}}++[:\#])?+                            # the start of a token, and a label like 'tel:'
    (?: (?P<address> [\w.+-]++ \ ?[\[(]at[\])]\ ? [\w-]++ (?: (?:\ ?[\[(]dot[\])]\ ?|\.) [\w-]++ )++ )
      | (?P<code> [^{_DELIMITERS}0-9@]*+ [0-9@] [^{_DELIMITERS}]*+              # a token with a digit or an at sign
                  (?: (?<=[0-9)]) \ [0-9(][0-9().-]*+ (?![^{_DELIMITERS}]) )*+ )    # and further groups of digits
    )""",
    regex.VERBOSE | regex.IGNORECASE,
)
_WORD = regex.compile(r"\p{L}++|[0-9]++")
_MIN_CHARACTERS = 6
_CONTEXT_CHARACTERS = 80


def find_validated_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, kind)`` for each leftmost match of a known format that passes validation for its kind."""
    for kind, pattern in _REGEX_BY_KIND.items():
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if _is_valid(kind, match[0])
        )


def mentions(text: str) -> list[dict]:
    """Return all identifier mentions, each with its matched text (``instance``) and context ``patterns``.

    ``kind`` is set for validated spans and is ``None`` for all other candidates.
    """
    spans, covered = list(find_validated_spans(text)), bytearray(len(text))
    for start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    spans += [
        (start, end, None)
        for start, end in _find_candidate_spans(text)
        if 1 not in covered[start:end]
    ]
    return [
        {
            "start": start,
            "end": end,
            "kind": kind,
            "instance": text[start:end],
            "patterns": _extract_context_patterns(text, start, end),
        }
        for start, end, kind in spans
    ]


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet) <= 3 and int(octet or 0) <= 255
            for octet in (p.lstrip("0") for p in value.split("."))
        )
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE.finditer(text):
        start = match.start(match.lastgroup)
        value = match[match.lastgroup].rstrip(".:()-/ ")
        if value.startswith("(") and ")" not in value:
            start, value = start + 1, value[1:]
        if sum(map(str.isalnum, value)) >= _MIN_CHARACTERS:
            yield start, start + len(value)


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return context patterns of up to three surrounding words from the same line.

    The span is replaced by a placeholder that indicates only whether it looks like an email address.
    """

    def tokenize(context: str) -> list[str]:
        return [
            "0" if word.isdigit() else word for word in _WORD.findall(context.lower())
        ]

    before = tokenize(
        text[max(0, start - _CONTEXT_CHARACTERS) : start].rpartition("\n")[2]
    )
    after = tokenize(text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0])
    value = text[start:end].lower()
    placeholder = (
        "<address>" if "@" in value or "[at]" in value or "(at)" in value else "<code>"
    )
    return [
        " ".join([*before[len(before) - left :], placeholder, *after[:right]])
        for left, right in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if left <= len(before) and right <= len(after)
    ]
