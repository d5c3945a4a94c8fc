"""Extract name-literal pairs from source and configuration text, with constant propagation.

The lexer is language-agnostic. It matches the syntax most languages share: a name, an assignment
operator, and a value made of quoted strings, unquoted words and references to earlier names.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

# Captures the password in a URL of the form scheme://user:password@host.
URL_PASSWORD_PATTERN = r"""://[^\s/:@"']*:([^\s/@"']+)@"""

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_SETTER_CALL_PATTERN = "define|put|putenv|setenv|setdefault|setProperty"
_TARGET_PATTERN = re.compile(
    rf"""
      \b (?:name|key) = ["'] ({_NAME_PATTERN}) ["'] \s+ value =             # an XML setting
    | < ({_NAME_PATTERN}) > (?= [^<>\n]++ </ )                              # an XML element
    | \b (?:name|key) ["']?+ : [ \t]*+ ["']?+ ({_NAME_PATTERN}) ["']?+      # a YAML or JSON setting
      [,\s]++ ["']?+ value ["']?+ : [ \t]*+
    | (?: \#define | \bENV ) [ \t]++ ({_NAME_PATTERN}) [ \t]++ (?!=)        # a macro or a Dockerfile line
    | (?: \b (?:{_SETTER_CALL_PATTERN}) \(                                # a call that stores a value,
        | \( (?: (?<=getenv.) | (?<=\.get.) | (?<=getProperty.) ) ) # or falls back on one
      \s*+ ["'] ({_NAME_PATTERN}) ["'] \s*+ , \s*+
    | (?<![\w.-]) -- ({_NAME_PATTERN}) [ \t]++ (?![-=:])                    # an option before its argument
    | (?m:^) [ \t]*+ ( {_NAME_PATTERN} (?: [ \t]*+ , [ \t]*+ {_NAME_PATTERN} )++ )  # several names at once
      [ \t]*+ :?= (?![=~>]) [ \t]*+
    | \.set ([A-Z]\w*+) \(                                          # a setter
    | (?<![\w.-]) -* ({_NAME_PATTERN}) ["']?+ \]?+                          # a variable, key or option
      (?: (?: [ \t]*+ : [ \t]*+ &?[A-Za-z][\w.\[\]<>?]*+ | [ \t]string ) (?=[ \t]=) )?  # its type
      [ \t]*+ (?: := | => | <- | \+= | =(?![=~]) | :(?![:/]) ) [ \t]*+
      (?: (?:Basic|Bearer) [ \t]++ )?                               # an HTTP header's scheme
    """,
    re.VERBOSE | re.ASCII,
)
_COMMA_PATTERN = re.compile(r"[ \t]*+,[ \t]*+")
_YAML_ANCHOR_PATTERN = re.compile(r"&([\w-]++)[ \t]++")
_STRING_PATTERN = re.compile(
    r"""
    (?: \(\s*+ )? [rbfuRBFU@]{0,2}
    (?: "{3} (.*?) "{3} | '{3} (.*?) '{3} | ` ([^`]*+) `
      | " ((?:[^"\\\n]++|\\.)*+) " | ' ((?:[^'\\\n]++|\\.)*+) ' )
    """,
    re.VERBOSE | re.DOTALL,
)
_YAML_BLOCK_PATTERN = re.compile(
    r"[|>][+-]?[ \t\r]*+\n([ \t]++)([^\r\n]++(?:[\r\n]++\1[^\r\n]++)*+)"
)
_UNQUOTED_VALUE_PATTERN = re.compile(r"""(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]])++""")
_CONCAT_PATTERN = re.compile(r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]++(?=["'])""")
_INTERPOLATION_PATTERN = re.compile(r"[$#]?\{(\w+)\}|\$(\w+)")


@dataclass(frozen=True, eq=False)
class Value:
    """The value bound to a name: a literal from the text, or a concatenation of values.

    Concatenations share their parts and are never materialised, because repeatedly doubling a
    string would grow it exponentially. The features needed for scoring are propagated instead.

    Attributes:
        span: Start and end offsets of a literal, excluding quotes.
        content: A literal's text.
        parts: The concatenated values.
        length: The number of characters, capped at ``sys.maxsize``.
        kinds: The character classes present: lowercase, uppercase, digits and symbols.
        is_quoted: Whether any part was quoted.
    """

    span: tuple[int, int] | None = None
    content: str = ""
    parts: tuple["Value", ...] = ()
    length: int = 0
    kinds: frozenset = frozenset()
    is_quoted: bool = False

    @classmethod
    def literal(cls, text: str, start: int, end: int, is_quoted: bool) -> "Value":
        content = text[start:end]
        char_classes = frozenset(
            (x.isalpha(), x.isupper(), x.isdigit()) for x in set(content) - {" "}
        )
        return cls((start, end), content, (), len(content), char_classes, is_quoted)

    @classmethod
    def joined(cls, values: Iterable["Value"]) -> "Value":
        parts = tuple(value for value in values if value.length)
        if len(parts) == 1:
            return parts[0]
        length = min(sum(part.length for part in parts), sys.maxsize)
        char_classes = frozenset().union(*(part.kinds for part in parts))
        return cls(
            None, "", parts, length, char_classes, any(part.is_quoted for part in parts)
        )


Constants = dict[str, Value]


def iter_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield each assignment target's name and its value at that point in the text.

    Quoted values are scanned afterwards, as they may contain nested assignments. A YAML block
    scalar is treated as one literal, and its lines are also scanned. A YAML anchor ``&name`` binds
    its value to the alias ``*name``. URL passwords are yielded last, under the name ``password``.
    """
    constants: Constants = {}
    regions = [(0, len(text))]
    while regions:
        position, end = regions.pop()
        block_end = position
        while target := _TARGET_PATTERN.search(text, position, end):
            names = [
                _normalize_name(name.strip())
                for name in target[target.lastindex].split(",")
            ]
            name, position = names[-1], target.end()
            if len(names) > 1 and (
                parsed := _parse_value_list(text, position, end, len(names), constants)
            ):
                values, position = parsed
                constants.update(zip(names, values))
                yield from zip(names, values)
                continue
            if position >= block_end and (
                block := _YAML_BLOCK_PATTERN.match(text, position, end)
            ):
                constants[name], block_end = (
                    Value.literal(text, *block.span(2), True),
                    block.end(),
                )
                yield name, constants[name]
                continue
            parts = (
                [constants.get(name, Value())]
                if target[0].rstrip().endswith("+=")
                else []
            )
            anchor = _YAML_ANCHOR_PATTERN.match(text, position, end)
            terms, position = _terms(text, anchor.end() if anchor else position, end)
            parts += [_evaluate(term, constants) for term in terms]
            regions += [
                term.span(term.lastindex)
                for term in terms
                if term.re is _STRING_PATTERN
            ]
            constants[name] = Value.joined(parts)
            if anchor:
                constants[f"*{anchor[1]}"] = constants[name]
            yield name, constants[name]
    for password in re.finditer(URL_PASSWORD_PATTERN, text, re.ASCII):
        yield "password", _evaluate(password, constants)


def _parse_value_list(
    text: str, position: int, end: int, count: int, constants: Constants
) -> tuple[list[Value], int] | None:
    """Return ``count`` comma-separated values and their end offset, or None if there are fewer."""
    values = []
    while True:
        terms, position = _terms(text, position, end)
        values.append(Value.joined(_evaluate(term, constants) for term in terms))
        if len(values) == count:
            return values, position
        if not (comma := _COMMA_PATTERN.match(text, position, end)):
            return None
        position = comma.end()


def _terms(text: str, position: int, end: int) -> tuple[list[re.Match], int]:
    """Parse concatenated strings and words, returning the matches and the end offset.

    Parsing stops at a call, a subscript or another assignment target.
    """
    terms = []
    while term := _STRING_PATTERN.match(
        text, position, end
    ) or _UNQUOTED_VALUE_PATTERN.match(text, position, end):
        next_target = _TARGET_PATTERN.match(text, position, end)
        if next_target and (
            next_target.end() > term.end()
            or _STRING_PATTERN.match(text, next_target.end(), end)
        ):
            break
        position = term.end()
        if term.re is _UNQUOTED_VALUE_PATTERN and text.startswith(("(", "["), position):
            break
        terms.append(term)
        if not (concat_op := _CONCAT_PATTERN.match(text, position, end)):
            break
        position = concat_op.end()
    return terms, position


def _evaluate(term: re.Match, constants: Constants) -> Value:
    is_quoted = term.re is _STRING_PATTERN
    if not is_quoted:
        names = [_normalize_name(name) for name in term[0].split("+")]
        if all(name in constants for name in names):
            return Value.joined(constants[name] for name in names)
    (start, end), parts = term.span(term.lastindex or 0), []
    for placeholder in _INTERPOLATION_PATTERN.finditer(term.string, start, end):
        if resolved := constants.get(placeholder[placeholder.lastindex]):
            parts += [
                Value.literal(term.string, start, placeholder.start(), is_quoted),
                resolved,
            ]
            start = placeholder.end()
    return Value.joined([*parts, Value.literal(term.string, start, end, is_quoted)])


def _normalize_name(name: str) -> str:
    return name.removeprefix("$").removeprefix("self.").removeprefix("this.")
