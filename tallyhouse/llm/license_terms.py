"""License families, their restriction scores, and a parser for ``SPDX-License-Identifier`` expressions."""

import re
from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"

# Each family's restriction score, from 0 (none) to 1 (no reuse), and its SPDX identifier prefixes.
_LICENSE_FAMILIES = {
    "public-domain": (0.1, ("cc0", "unlicense", "0bsd")),
    "mit": (0.2, ("mit",)),
    "bsd": (0.2, ("bsd",)),
    "isc": (0.2, ("isc",)),
    "zlib": (0.2, ("zlib",)),
    "boost": (0.2, ("bsl",)),
    "apache": (0.2, ("apache",)),
    "cc-by": (0.3, ("cc-by",)),
    "mpl": (0.5, ("mpl",)),
    "epl": (0.5, ("epl",)),
    "lgpl": (0.5, ("lgpl",)),
    "cc-by-sa": (0.6, ("cc-by-sa",)),
    "gfdl": (0.6, ("gfdl",)),
    "gpl": (0.7, ("gpl",)),
    "agpl": (0.8, ("agpl",)),
    "cc-by-nd": (0.9, ("cc-by-nd",)),
    "cc-by-nc": (0.9, ("cc-by-nc",)),
    UNKNOWN: (0.9, ()),
    "reserved": (1.0, ()),
}

RESTRICTION_BY_LABEL = {
    label: restriction for label, (restriction, _) in _LICENSE_FAMILIES.items()
}

_LABEL_BY_PREFIX = {
    prefix: label
    for label, (_, prefixes) in _LICENSE_FAMILIES.items()
    for prefix in prefixes
}
_PREFIX_PATTERN = re.compile(
    f"({'|'.join(sorted(_LABEL_BY_PREFIX, key=len, reverse=True))})(?![a-z])"
)
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[a-z0-9][a-z0-9.:+-]*)", re.IGNORECASE | re.ASCII
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class LicenseTerms(NamedTuple):
    """The license families in an expression and the restriction score of its most permissive option."""

    labels: frozenset[str]
    restriction: float


def evaluate(text: str, start: int = 0) -> tuple[LicenseTerms, int]:
    """Evaluate the SPDX expression at ``start`` and return its license terms and end offset.

    ``OR`` takes the lower restriction and ``AND`` the higher. ``WITH`` has the highest precedence, and its exception
    lowers GPL and AGPL to the LGPL score. Parsing stops at the end of the line or at trailing prose. A malformed
    expression is treated as an unknown license.
    """
    stack = []
    try:
        tokens, end = _tokenize(text, start)
        for token in _to_postfix(tokens):
            stack.append(
                _apply_operator(token, stack.pop(-2), stack.pop())
                if token in _PRECEDENCE
                else token
            )
    except ValueError:
        return _lookup_terms(UNKNOWN), start
    return _lookup_terms(stack.pop()), end


def _tokenize(text: str, position: int) -> tuple[list[str], int]:
    """Return lowercase tokens and the end offset. Operands and operators must alternate and parentheses must match."""
    tokens, expects_operand, depth = [], True, 0
    while match := _TOKEN_PATTERN.match(text, position):
        token = match[1].lower()
        follows_operand = token == ")" or token in _PRECEDENCE
        if follows_operand == expects_operand or (token == ")" and not depth):
            break
        tokens.append(token)
        depth += (token == "(") - (token == ")")
        expects_operand = token == "(" or token in _PRECEDENCE
        position = match.end()
    if expects_operand or depth:
        raise ValueError("the expression is unfinished")
    return tokens, position


def _to_postfix(tokens: list[str]) -> Iterator[str]:
    """Convert infix tokens to postfix with Dijkstra's shunting-yard algorithm. Operators are left-associative."""
    operator_stack = []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            yield from iter(operator_stack.pop, "(")
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    yield from reversed(operator_stack)


def _apply_operator(
    operator: str, left: LicenseTerms | str, right: LicenseTerms | str
) -> LicenseTerms:
    if operator == "with":
        if not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("WITH joins one licence and one exception")
        terms = _lookup_terms(left)
        return (
            LicenseTerms(terms.labels, RESTRICTION_BY_LABEL["lgpl"])
            if terms.labels & {"gpl", "agpl"}
            else terms
        )
    left = _lookup_terms(left)
    right = _lookup_terms(right)
    combine = min if operator == "or" else max
    return LicenseTerms(
        left.labels | right.labels, combine(left.restriction, right.restriction)
    )


def _lookup_terms(operand: LicenseTerms | str) -> LicenseTerms:
    if not isinstance(operand, str):
        return operand
    prefix_match = _PREFIX_PATTERN.match(operand)
    label = _LABEL_BY_PREFIX[prefix_match[1]] if prefix_match else UNKNOWN
    return LicenseTerms(frozenset([label]), RESTRICTION_BY_LABEL[label])
