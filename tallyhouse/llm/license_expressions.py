"""Licence expressions such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND Zlib``.

WITH binds tighter than AND, and AND tighter than OR. Names and operators may be in any case.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")


def tokenize_expression(text: bytes, offset: int) -> Iterator[str]:
    """Yield identifiers, operators and parentheses from ``offset``, stopping at a newline or unsupported character."""
    while match := _TOKEN.match(text, offset):
        yield match[1].decode()
        offset = match.end()


def to_postfix(tokens: Iterable[str], is_known: Callable[[str], bool]) -> list[str]:
    """Convert the longest well-formed prefix of ``tokens`` to lowercase postfix notation.

    Uses the shunting-yard algorithm. A tag may be followed by prose, so a lowercase operator is
    accepted before an identifier only if that identifier passes ``is_known``. Returns an empty list
    if there is no valid expression.
    """
    output, operator_stack = [], []
    last_valid_state = (0, [])
    paren_depth = 0
    prev_token = "("
    for raw_token in tokens:
        token = raw_token.lower()
        expects_operand = prev_token == "(" or prev_token.lower() in PRECEDENCE
        if expects_operand == (token in PRECEDENCE or token == ")"):
            break
        if token == "(":
            if prev_token.lower() == "with":
                break
            operator_stack.append(token)
            paren_depth += 1
        elif token == ")":
            if not paren_depth:
                break
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            paren_depth -= 1
        elif token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif prev_token in PRECEDENCE and not is_known(token):
            break
        else:
            output.append(token)
        if not paren_depth and token not in PRECEDENCE:
            last_valid_state = (len(output), operator_stack[::-1])
        prev_token = raw_token
    valid_length, pending_operators = last_valid_state
    return output[:valid_length] + pending_operators


def evaluate(
    postfix: Sequence[str],
    score_license: Callable[[str], float],
    apply_exception: Callable[[float, str], float],
) -> float:
    """Compute the reuse score of a postfix expression. OR takes the higher license score and AND takes the lower."""
    scores = []
    for i, token in enumerate(postfix):
        if token == "with":
            scores.pop()
            scores.append(apply_exception(scores.pop(), postfix[i - 1]))
        elif token in PRECEDENCE:
            scores.append((max if token == "or" else min)(scores.pop(), scores.pop()))
        else:
            scores.append(score_license(token))
    return scores.pop()
