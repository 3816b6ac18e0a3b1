"""Strict JSON validation and top-level member extraction, evaluated inside the JVM.

Spark's JSON parser fails on deep nesting, long numbers and long keys. It is used here only to
decode strings, so none of these limits apply to the functions in this module.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 8259 tokens. Repetition is possessive to avoid a stack overflow on long input.
_WHITESPACE = r"[ \t\n\r]*+"
_CHARACTERS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'"{_CHARACTERS}"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = f"{_STRING}|{_NUMBER}|true|false|null"
_TOKEN = rf"(?:{_SCALAR}|[\[\]{{}},:])"

# The JSON grammar as a pushdown automaton: state -> {allowed token: states to push}.
# V expects a value and K a key; a and o follow an opening bracket, and A and O an item or a member.
# The token " stands for a string and 0 for any other scalar.
_GRAMMAR = {
    "V": {'"': "", "0": "", "[": "a", "{": "o"},
    "a": {'"': "A", "0": "A", "[": "aA", "{": "oA", "]": ""},
    "A": {",": "VA", "]": ""},
    "o": {'"': ":", "}": ""},
    "K": {'"': ":"},
    ":": {":": "VO"},
    "O": {",": "K", "}": ""},
}

_UNLIMITED_STRING_OPTIONS = f"map('maxStringLen', '{2**31 - 1}')"


def is_json(text: str) -> Column:
    """Check whether ``text`` is exactly one RFC 8259 value. Returns null for null input.

    A single regex accepts shallow JSON, the common case. Other input is validated token by token.
    """
    return F.expr(
        rf"{text} RLIKE r'\A{_build_value_pattern(2)}\z' OR ({_grammar_check_sql(text)})"
    )


def is_invalid_json(text: str) -> Column:
    """Check whether a JSON column would reject ``text``. Null counts as valid."""
    return F.expr(f"{text} IS NOT NULL") & ~is_json(text)


def get_member_types(text: str) -> Column:
    """Return the sorted ``(key, position, type)`` of each top-level member of a JSON object.

    Every occurrence of a duplicate key is included. Returns null unless ``text`` is a valid object.
    """
    member_types_sql = f"""sort_array(transform({_extract_members_sql(text)}, (member, i) -> named_struct(
        'key', member[0],
        'position', i,
        'type', CASE member[1]
            WHEN '' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
            ELSE 'number' END)))"""
    return F.when(_is_object(text), F.expr(member_types_sql))


def deduplicate_members(members: str) -> Column:
    """Deduplicate the result of ``get_member_types`` by key, keeping the last occurrence."""
    is_last = f"member.key IS DISTINCT FROM get({members}, i + 1).key"
    return F.expr(f"filter({members}, (member, i) -> {is_last})")


def get_string_member(text: str, key: str) -> Column:
    """Return a valid JSON object's last top-level value for ``key`` if it is a string, else null."""
    matches = F.filter(
        F.expr(_extract_members_sql(text)), lambda member: member[0] == key
    )
    values = F.transform(matches, lambda member: F.when(member[1] == "", member[2]))
    return F.when(_is_object(text), F.try_element_at(values, F.lit(-1)))


def _build_value_pattern(depth: int) -> str:
    """Build a regex for a value nested at most ``depth`` levels, with surrounding whitespace."""
    if depth == 0:
        return f"{_WHITESPACE}(?:{_SCALAR}){_WHITESPACE}"
    inner = _build_value_pattern(depth - 1)
    items = rf"(?:{inner}(?:,(?!{_WHITESPACE}\])|(?=\])))*+"
    members = rf"(?:{_WHITESPACE}{_STRING}{_WHITESPACE}:{inner}(?:,(?!{_WHITESPACE}\}})|(?=\}})))*+"
    return rf"{_WHITESPACE}(?:{_SCALAR}|\[{items}{_WHITESPACE}\]|\{{{members}{_WHITESPACE}\}}){_WHITESPACE}"


def _grammar_check_sql(text: str) -> str:
    """Build SQL that validates tokens with a state stack; an unexpected token sets it to null."""
    transitions = ", ".join(
        f"'{state}{token}', '{next_states}'"
        for state, allowed in _GRAMMAR.items()
        for token, next_states in allowed.items()
    )
    token = """IF(contains('"[]{},:', initial), initial, '0')"""
    final_stack = f"""aggregate(regexp_extract_all({text}, r'(?=(.)){_TOKEN}', 1), 'V',
        (stack, initial) -> map({transitions})[substr(stack, 1, 1) || {token}] || substr(stack, 2))"""
    return rf"{text} RLIKE r'\A(?:{_WHITESPACE}{_TOKEN})*+{_WHITESPACE}\z' AND {final_stack} <=> ''"


def _is_object(text: str) -> Column:
    return F.expr(rf"{text} RLIKE r'\A{_WHITESPACE}\{{'") & is_json(text)


def _extract_members_sql(text: str) -> str:
    """Build SQL that extracts the top-level members of a valid JSON object.

    Each member is ``[key, '', string value]`` or ``[key, first character, '']``. The text is split
    after each bracket, and only the chunks that start at the top level are parsed.
    """
    chunks = rf"""regexp_extract_all({text}, r'\G(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]', 0)"""
    top_level = f"""aggregate({chunks}, named_struct('depth', 0, 'kept', ''),
        (seen, piece) -> named_struct(
            'depth', seen.depth + IF(endswith(piece, '{{') OR endswith(piece, '['), 1, -1),
            'kept', IF(seen.depth = 1, seen.kept || piece, seen.kept))).kept"""
    member_pattern = (
        f'({_STRING}){_WHITESPACE}:{_WHITESPACE}(?:"({_CHARACTERS})"|(.)[^,}}]*+)'
    )
    member_arrays = (
        f"""regexp_replace({top_level}, r'{member_pattern}', '[$1,"$3","$2"]')"""
    )
    json_array = f"concat('[', trim(TRAILING '}}' FROM {member_arrays}), ']')"
    return (
        f"from_json({json_array}, 'ARRAY<ARRAY<STRING>>', {_UNLIMITED_STRING_OPTIONS})"
    )
