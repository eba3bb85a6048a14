"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}``, ``{% for name in expression %}``,
``{% if %}``, ``{% elif %}``, ``{% else %}``, ``{% generation %}`` and their
``end`` tags. Expressions know strings, whole numbers, names, ``.field``, ``==``,
``!=``, ``and``, ``or``, ``not``, ``+``, brackets and ``| filter``. There are no
calls and no attributes of Python objects, so a template reads only what it is
given. It is parsed into a tree, parts without names are worked out once, and the
rest becomes nested closures. What stands inside ``generation`` is reported as
spans of the output, for the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tasks import slices

# Strings that mark turns; inside texts they are escaped.
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "[/TEXT]"]
INSTRUCT = ("{% for turn in turns %}"
            "{% if turn.role == 'user' %}[INST] {{ turn.text | guard }} [/INST]"
            "{% elif turn.role == 'assistant' %}{% generation %}{{ turn.text | guard }}{% endgeneration %}</s>"
            "{% else %}[ROLE]{{ turn.role | guard }}[/ROLE]{{ turn.text | guard }}[/TEXT]{% endif %}"
            "{% endfor %}")
TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<text>.*?)\[/TEXT\]"
                  r"|(?P<assistant>.*?)</s>", re.S)

_INSIDE = "|".join(f"(?<={re.escape(c[0])}){{}}(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS)
_GUARD, _UNGUARD = re.compile(_INSIDE.replace("{}", "")), re.compile(_INSIDE.replace("{}", r"\\"))


def guard(text: str) -> str:
    """Put a backslash after the first character of each control string, also of those that have some already."""
    return _GUARD.sub(r"\\", text)


def unguard(text: str) -> str:
    """Undo :func:`guard`."""
    return _UNGUARD.sub("", text)


FILTERS: dict[str, Callable[[str], str]] = {"guard": guard, "trim": str.strip, "upper": str.upper, "lower": str.lower}
TAGS = re.compile(r"\{\{((?:'[^']*'|\"[^\"]*\"|.)*?)\}\}|\{%((?:'[^']*'|\"[^\"]*\"|.)*?)%\}", re.S)
TOKENS = re.compile(r"\s*('[^']*'|\"[^\"]*\"|\w+|==|!=|[.+|()])")
OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "not": lambda a: not a,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, ".": lambda a, b: a[b] if isinstance(a, dict) else None,
}


class TemplateError(ValueError):
    """The template isn't well formed."""


class Expression:
    """Recursive-descent parser of one expression; nodes are tuples (kind, parts)."""

    LEVELS = [["or"], ["and"], ["==", "!="], ["+"]]

    def __init__(self, source: str):
        self.tokens = TOKENS.findall(source)
        if "".join(self.tokens) != re.sub(r"\s+(?=(?:[^'\"]|'[^']*'|\"[^\"]*\")*$)", "", source):
            raise TemplateError(f"can't read {source!r}")

    def parse(self) -> tuple:
        node = self.level(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return node

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def level(self, n: int) -> tuple:
        if n == len(self.LEVELS):
            return self.operand()
        node = self.level(n + 1)
        while sign := self.take(*self.LEVELS[n]):
            node = fold((sign, node, self.level(n + 1)))
        return node

    def operand(self) -> tuple:
        if self.take("not"):
            return fold(("not", self.operand()))
        if not self.tokens:
            raise TemplateError("an expression ends too early")
        token = self.tokens.pop(0)
        if token == "(":
            node = self.level(0)
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
        elif token[0] in "'\"":
            node = ("value", token[1:-1].replace("\\n", "\n"))
        elif token.isdecimal():
            node = ("value", int(token))
        elif token.isidentifier():
            node = ("name", token)
        else:
            raise TemplateError(f"unexpected {token!r}")
        while sign := self.take(".", "|"):
            name = self.tokens.pop(0) if self.tokens else ""
            if sign == "|" and name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            node = fold((".", node, ("value", name)) if sign == "." else ("filter", node, ("value", name)))
        return node


def fold(node: tuple) -> tuple:
    """Work out an operation whose parts are all known."""
    return ("value", evaluator(node)({})) if all(part[0] == "value" for part in node[1:]) else node


def evaluator(node: tuple) -> Callable[[dict], object]:
    """A closure that gives the value of an expression for given names."""
    kind, *parts = node
    if kind == "value":
        return lambda names, value=parts[0]: value
    if kind == "name":
        return lambda names, name=parts[0]: names.get(name)
    if kind == "filter":
        of, name = evaluator(parts[0]), FILTERS[parts[1][1]]
        return lambda names: name(written(of(names)))
    operation, of = OPERATIONS[kind], [evaluator(part) for part in parts]
    return lambda names: operation(*(part(names) for part in of))


def written(value: object) -> str:
    return "" if value is None else str(value)


class Output:
    """Text written so far, its length, and the spans written inside ``generation``."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def parse(template: str) -> list[tuple]:
    """The template's tree: text, put, for, if and generation nodes."""
    items, at = [], 0
    for tag in TAGS.finditer(template):
        items += [("text", template[at:tag.start()]), ("put", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    items.append(("text", template[at:]))

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while items:
            kind, source = items.pop(0)
            if kind == "put":
                value = Expression(source).parse()
                kind, source = ("text", written(value[1])) if value[0] == "value" else ("put", value)
            if kind == "text" and nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + source)
            elif kind != "tag":
                nodes.append((kind, source))
            elif source.split(" ")[0] in ends:
                return nodes, source
            else:
                nodes += statement(source)
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def statement(source: str) -> list[tuple]:
        if source == "generation":
            return [("generation", block("endgeneration")[0])]
        if loop := re.fullmatch(r"for (\w+) in (.+)", source, re.S):
            return [("for", loop[1], Expression(loop[2]).parse(), block("endfor")[0])]
        if not source.startswith("if "):
            raise TemplateError(f"unexpected tag {source!r}")
        test = Expression(source[3:]).parse()
        body, end = block("elif", "else", "endif")
        other = statement(end[2:]) if end.startswith("elif ") else block("endif")[0] if end == "else" else []
        return (body if test[1] else other) if test[0] == "value" else [("if", test, body, other)]

    return block()[0]


def writer(nodes: list[tuple]) -> Callable[[dict, Output], None]:
    """A closure that writes the nodes for given names."""
    steps = [one_writer(*node) for node in nodes]

    def write(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return write


def one_writer(kind: str, *parts) -> Callable[[dict, Output], None]:
    if kind == "text":
        return lambda names, out: out.write(parts[0])
    if kind == "put":
        value = evaluator(parts[0])
        return lambda names, out: out.write(written(value(names)))
    if kind == "if":
        test, body, other = evaluator(parts[0]), writer(parts[1]), writer(parts[2])
        return lambda names, out: (body if test(names) else other)(names, out)
    if kind == "generation":
        inside = writer(parts[0])

        def marked(names: dict, out: Output) -> None:
            start = out.length
            inside(names, out)
            out.spans.append((start, out.length))

        return marked
    name, rows, body = parts[0], evaluator(parts[1]), writer(parts[2])

    def loop(names: dict, out: Output) -> None:
        for row in rows(names) or []:
            body({**names, name: row}, out)

    return loop


@cache
def compile_template(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from names to the formatted text and its generation spans (in characters)."""
    write = writer(parse(template))

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(names, out)
        return "".join(out.parts), out.spans

    return render


def format_chats(rows: DataFrame, template: str = INSTRUCT) -> DataFrame:
    """Format each conversation of ``rows`` (conv_id, turn, role, text), in order of turn.

    Returns conv_id, formatted and loss_spans (start, end; the end is exclusive).
    Null roles and texts are empty. Turns with equal numbers follow by role and
    text, and repeated rows are repeated turns; rows without a conv_id form one
    conversation. Other columns are not read.
    """
    compile_template(template)
    schema = "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for part in slices(batches):
            done = [render({"turns": turns}) for turns in part.column(1).to_pylist()]
            yield pa.record_batch([part.column(0), pa.array([text for text, _ in done], pa.string()),
                                   pa.array([[{"start": s, "end": e} for s, e in m] for _, m in done], spans)],
                                  names=["conv_id", "formatted", "loss_spans"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInArrow(run, schema))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a text formatted with ``INSTRUCT``."""
    found = []
    for turn in TURN.finditer(text):
        role = turn["role"] if turn.lastgroup == "text" else turn.lastgroup
        found.append((unguard(role), unguard(turn[turn.lastgroup])))
    return found


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read conversations formatted with ``INSTRUCT`` back.

    Returns conv_id, turns (role, text), loss_text (what stands under the loss
    mask, unescaped) and formatted_chars.
    """
    schema = "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, spans = part.column(1).to_pylist(), part.column(2).to_pylist()
            yield pa.record_batch([
                part.column(0),
                pa.array([[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts], turns),
                pa.array(["".join(unguard(t[s["start"]:s["end"]]) for s in m) for t, m in zip(texts, spans)], pa.string()),
                pa.array([len(t) for t in texts], pa.int64())],
                names=["conv_id", "turns", "loss_text", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(run, schema)
