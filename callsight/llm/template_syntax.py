"""Parser for chat templates, which use a small, restricted subset of Jinja.

Supported statements are ``{{ value }}``, ``{% if %}`` with ``elif`` and ``else``,
``{% set name = value %}``, ``{% generation %}`` to mark training targets, and a single top-level
``{% for name in messages %}``. ``{# comments #}`` are dropped, and a ``-`` inside a tag's braces
strips the adjacent whitespace. Supported expressions are literals, names, ``a.b``, ``a['b']``,
``a if b else c``, ``and``, ``or`` and the ``OPERATIONS`` below. Templates cannot call functions,
import modules or access Python attributes.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

FILTERS: dict[str, Callable] = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
OPERATIONS: dict[str, Callable] = FILTERS | {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in items,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: f"{left}{right}",
    "%": lambda left, right: operator.index(left) % right,
    "item": operator.getitem,
    "list": lambda *items: items,
}

_KEYWORDS = {
    "true": True,
    "false": False,
    "none": None,
    "True": True,
    "False": False,
    "None": None,
}
_PRECEDENCE = (("==", "!=", "<", "<=", ">", ">=", "in"), ("+", "-"), ("~",), ("%",))
_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    r"(\{\{" + _TAG_BODY_PATTERN + r"\}\}|\{%" + _TAG_BODY_PATTERN + r"%\}|\{#.*?#\})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(_STRING_PATTERN + r"|\w+|[=!<>]=|\S", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not allow."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    operation: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


Expression = Constant | Name | Apply | Conditional


@dataclass(frozen=True)
class Emit:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class IfStatement:
    test: Expression
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


Block = tuple[Emit | Assign | IfStatement | Generation, ...]


@dataclass(frozen=True)
class SyntaxTree:
    """A parsed template: opening block, message loop variable, loop body and closing block."""

    opening: Block
    variable: str
    turn: Block
    closing: Block


def parse(source: str) -> SyntaxTree:
    """Parse a template into a syntax tree."""
    parser = _Parser(source)
    opening = parser.block()
    parser.expect("{%", "for")
    variable = parser.name()
    parser.expect("in", "messages", "%}")
    turn = parser.block()
    parser.expect("{%", "endfor", "%}")
    closing = parser.block()
    parser.expect("")
    return SyntaxTree(opening, variable, turn, closing)


def _tokens(source: str) -> list[str]:
    """Tokenize ``source``, emitting text as ``{{ }}`` literals so it shares the tag grammar."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    tokens = []
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag or string is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        text = text.rstrip() if tag[2:3] == "-" else text
        tokens += ["{{", repr(text), "}}"]
        if tag and not tag.startswith("{#"):
            tag_body = tag[2:-2].removeprefix("-").removesuffix("-")
            tokens += [tag[:2], *_TOKEN_PATTERN.findall(tag_body), tag[-2:]]
    return tokens


class _Parser:
    """Recursive descent parser. The empty token marks the end of input."""

    def __init__(self, source: str):
        self._tokens = deque([*_tokens(source), ""])

    def accept(self, *expected: str) -> bool:
        if any(
            token != expected_token
            for token, expected_token in zip(self._tokens, expected)
        ):
            return False
        for _ in expected:
            self._take()
        return True

    def expect(self, *expected: str) -> None:
        for token in expected:
            if not self.accept(token):
                found = " ".join(list(self._tokens)[:3]) or "the end"
                raise TemplateError(
                    f"expected {' '.join(expected) or 'the end'}, found {found}"
                )

    def name(self) -> str:
        token = self._take()
        if not token.isidentifier() or token.startswith("_"):
            raise TemplateError(f"{token!r} is not a name")
        return token

    def block(self) -> Block:
        statements = []
        while True:
            if self.accept("{{"):
                statements.append(Emit(self._closed_by("}}")))
            elif self.accept("{%", "if"):
                statements.append(self._branch())
                self.expect("{%", "endif", "%}")
            elif self.accept("{%", "set"):
                name = self.name()
                self.expect("=")
                statements.append(Assign(name, self._closed_by("%}")))
            elif self.accept("{%", "generation", "%}"):
                statements.append(Generation(self.block()))
                self.expect("{%", "endgeneration", "%}")
            else:
                return tuple(statements)

    def _take(self) -> str:
        return self._tokens.popleft() if self._tokens[0] else ""

    def _branch(self) -> IfStatement:
        test, then = self._closed_by("%}"), self.block()
        if self.accept("{%", "elif"):
            return IfStatement(test, then, (self._branch(),))
        return IfStatement(
            test, then, self.block() if self.accept("{%", "else", "%}") else ()
        )

    def _closed_by(self, closing_token: str) -> Expression:
        value = self._expression()
        self.expect(closing_token)
        return value

    def _expression(self) -> Expression:
        value = self._either()
        if not self.accept("if"):
            return value
        test = self._either()
        return Conditional(
            test, value, self._expression() if self.accept("else") else Constant("")
        )

    def _either(self) -> Expression:
        left = self._both()
        return Conditional(left, left, self._either()) if self.accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Conditional(left, self._both(), left) if self.accept("and") else left

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),)) if self.accept("not") else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE):
            return self._postfix()
        left = self._binary(level + 1)
        while self._tokens[0] in _PRECEDENCE[level]:
            left = Apply(self._take(), (left, self._binary(level + 1)))
        return left

    def _postfix(self) -> Expression:
        value = self._atom()
        while True:
            if self.accept("."):
                value = Apply("item", (value, Constant(self.name())))
            elif self.accept("["):
                value = Apply("item", (value, self._closed_by("]")))
            elif not self.accept("|"):
                return value
            elif (name := self.name()) in FILTERS:
                value = Apply(name, (value,))
            else:
                raise TemplateError(f"unknown filter {name!r}")

    def _atom(self) -> Expression:
        if self.accept("("):
            return self._closed_by(")")
        if self.accept("["):
            items = [self._expression()]
            while self.accept(","):
                items.append(self._expression())
            self.expect("]")
            return Apply("list", tuple(items))
        token = self._tokens[0]
        if token in _KEYWORDS:
            return Constant(_KEYWORDS[self._take()])
        if token.isdecimal():
            return Constant(int(self._take()))
        if re.fullmatch(_STRING_PATTERN, token, re.DOTALL):
            return Constant(ast.literal_eval(self._take().replace("\n", r"\n")))
        return Name(self.name())
