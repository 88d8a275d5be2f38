"""A small sandboxed template language for conversations.

A template is text with ``{{ value }}``, ``{% for m in messages %}``,
``{% if test %}`` / ``{% else %}`` and ``{% generation %}``, each block closed
by ``{% end... %}``. Values are quoted strings, names, fields (``m.role``),
``loop.first``, ``loop.last``, sums (``a + b``), comparisons (``==``, ``!=``)
and ``not``; ``| escape`` protects control strings. Nothing else can be
named or called.

``compile_template`` parses it into a syntax tree, folds constants and builds
Python closures. Rendering yields pieces of text one message at a time, each
marked as generated (to be learnt) or not, so a conversation of any length
needs the memory of one message.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

Piece = tuple[str, bool]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(==|!=|[+|])|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)?))""")


class TemplateError(ValueError):
    """The template isn't in the language."""


class Escaper:
    r"""Keeps control strings out of texts, reversibly: after the first
    character of each one (``<|end|>``) a backslash is put in (``<\|end|>``),
    and one more where there are some already."""

    def __init__(self, controls: Sequence[str]):
        either = "|".join(re.escape(c[0]) + r"(\\*)" + re.escape(c[1:]) for c in sorted(controls, key=len, reverse=True))
        self._found = re.compile(either)

    def escape(self, text: str) -> str:
        return self._found.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self._found.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


@dataclass
class Text:
    value: str


@dataclass
class Name:
    path: tuple[str, ...]


@dataclass
class Call:
    """An operator (``+``, ``==``, ``!=``, ``not``, ``escape``) and its operands."""
    op: str
    args: list


@dataclass
class Block:
    """``for``, ``if``, ``generation`` or the whole template."""
    kind: str
    test: object = None
    loop: tuple[str, str] = ("", "")
    body: list = field(default_factory=list)
    other: list | None = None


def _expression(source: str):
    tokens, at = [], 0
    source = source.strip()
    while at < len(source):
        m = _TOKEN.match(source, at)
        if not m:
            raise TemplateError(f"can't read {source!r}")
        tokens.append(m.group().strip())
        at = m.end()

    def operand():
        if not tokens:
            raise TemplateError(f"{source!r} ends too early")
        t = tokens.pop(0)
        if t[0] in "\"'":
            value = Text(t[1:-1].replace("\\n", "\n"))
        elif (t[0].isalpha() or t[0] == "_") and t != "not":
            value = Name(tuple(t.split(".")))
        else:
            raise TemplateError(f"unexpected {t!r}")
        while tokens[:1] == ["|"]:
            if tokens[1:2] != ["escape"]:
                raise TemplateError("the only filter is escape")
            del tokens[:2]
            value = Call("escape", [value])
        return value

    def joined(part: Callable, ops: Sequence[str]):
        tree = part()
        while tokens and tokens[0] in ops:
            tree = Call(tokens.pop(0), [tree, part()])
        return tree

    def test():
        if tokens[:1] == ["not"]:
            del tokens[0]
            return Call("not", [test()])
        return joined(lambda: joined(operand, ["+"]), ["==", "!="])

    tree = test()
    if tokens:
        raise TemplateError(f"unexpected {tokens[0]!r}")
    return tree


def parse(source: str) -> Block:
    """The template's syntax tree."""
    root = Block("template")
    open_blocks, at = [root], 0

    def add(node) -> None:
        top = open_blocks[-1]
        (top.body if top.other is None else top.other).append(node)

    for m in _TAG.finditer(source):
        if source[at:m.start()]:
            add(Text(source[at:m.start()]))
        at = m.end()
        if m[1] is not None:
            add(_expression(m[1]))
            continue
        word, _, rest = m[2].strip().partition(" ")
        if word == "for":
            names = re.fullmatch(r"\s*(\w+)\s+in\s+(\w+)\s*", rest)
            if not names:
                raise TemplateError(f"can't read 'for {rest}'")
            block = Block("for", loop=(names[1], names[2]))
        elif word == "if":
            block = Block("if", test=_expression(rest))
        elif word == "generation":
            block = Block("generation")
        elif word == "else" and open_blocks[-1].kind == "if" and open_blocks[-1].other is None:
            open_blocks[-1].other = []
            continue
        elif word == "end" + open_blocks[-1].kind:
            open_blocks.pop()
            continue
        else:
            raise TemplateError(f"unexpected {{% {word} %}}")
        add(block)
        open_blocks.append(block)
    if len(open_blocks) > 1:
        raise TemplateError(f"{{% {open_blocks[-1].kind} %}} isn't closed")
    if source[at:]:
        root.body.append(Text(source[at:]))
    return root


_OPS: dict[str, Callable] = {"+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "not": lambda a: not a}


def fold(node, escaper: Escaper):
    """The tree with all that is constant worked out: operators on texts, tests
    that can't change, and neighbouring texts joined."""
    if isinstance(node, Call):
        args = [fold(a, escaper) for a in node.args]
        if all(isinstance(a, Text) for a in args):
            values = [a.value for a in args]
            return Text(escaper.escape(*values) if node.op == "escape" else _OPS[node.op](*values))
        return Call(node.op, args)
    if isinstance(node, Block):
        test = node.test and fold(node.test, escaper)
        return Block(node.kind, test, node.loop, _fold_all(node.body, escaper), node.other and _fold_all(node.other, escaper))
    return node


def _fold_all(nodes: list, escaper: Escaper) -> list:
    out: list = []
    for node in (fold(n, escaper) for n in nodes):
        if isinstance(node, Text):
            node = Text(str(node.value))
        if isinstance(node, Block) and node.kind == "if" and isinstance(node.test, Text):
            kept = node.body if node.test.value else node.other or []
        else:
            kept = [node]
        for n in kept:
            if isinstance(n, Text) and out and isinstance(out[-1], Text):
                out[-1] = Text(out[-1].value + n.value)
            else:
                out.append(n)
    return out


def _value(node, escaper: Escaper) -> Callable[[dict], object]:
    if isinstance(node, Text):
        return lambda names: node.value
    if isinstance(node, Name):
        first, *rest = node.path
        if rest:
            return lambda names: names[first][rest[0]]
        return lambda names: names[first]
    args = [_value(a, escaper) for a in node.args]
    run = escaper.escape if node.op == "escape" else _OPS[node.op]
    return lambda names: run(*(a(names) for a in args))


def _renderer(node, escaper: Escaper, learnt: bool) -> Callable[[dict], Iterator[Piece]]:
    if not isinstance(node, Block):
        value = _value(node, escaper)

        def one(names: dict) -> Iterator[Piece]:
            found = value(names)
            yield str(found) if isinstance(found, bool) else found, learnt
        return one

    learnt = learnt or node.kind == "generation"
    parts = [_renderer(n, escaper, learnt) for n in node.body]
    others = [_renderer(n, escaper, learnt) for n in node.other or []]

    def body(names: dict, chosen=parts) -> Iterator[Piece]:
        for part in chosen:
            yield from part(names)

    if node.kind == "if":
        test = _value(node.test, escaper)
        return lambda names: body(names, parts if test(names) else others)
    if node.kind == "for":
        item, items = node.loop

        def loop(names: dict) -> Iterator[Piece]:
            rows, first = iter(names[items]), True
            row = next(rows, None)
            while row is not None:
                after = next(rows, None)
                yield from body({**names, item: row, "loop": {"first": first, "last": after is None}})
                row, first = after, False
        return loop
    return body


def compile_template(source: str, controls: Sequence[str]) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from a conversation's messages to its pieces of text."""
    escaper = Escaper(controls)
    render = _renderer(fold(parse(source), escaper), escaper, False)
    return lambda messages: (p for p in render({"messages": messages}) if p[0])
