"""Personal data replaced by keyed surrogates.

Each detected entity is replaced by another of its type, script and format. A
surrogate is a keyed permutation of all entities of that format, so the same
entity gets the same surrogate in every document, and different entities never
share one, without any table of replacements.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

from depradar.llm.text import with_text_columns

# Common given names, by the gender they suggest.
FEMALE = (
    "Alice Ana Andrea Anna Anne Barbara Camille Carmen Caroline Catherine Charlotte Chloe Claire Claudia Elena Elizabeth Emily Emma Eva Helen Ingrid Isabel Jennifer"
    " Jessica Julia Karen Katharina Laura Lea Linda Lisa Lucia Manon Margaret Maria Marie Marta Mary Monika Nancy Nathalie Patricia Petra Pilar Sabine Sandra Sarah"
    " Sofia Sophie Susan Susanne Teresa Ursula"
).split()
MALE = (
    "Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Carlos Charles Christian Christopher Daniel David Diego Edward Felix Fernando Francisco George Hans"
    " Henri Jacques James Javier Jean John Jorge Jose Joseph Juan Julien Klaus Louis Lukas Manuel Mark Markus Martin Matthew Michael Miguel Nicolas Pablo Paul Pedro"
    " Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang"
).split()
# Forms of address that come before a name, by gender.
FEMALE_TITLES = "Mrs Ms Miss Frau Mme Madame Mlle Sra Señora Doña".split()
MALE_TITLES = "Mr Herr Monsieur Sr Señor Don".split()
OTHER_TITLES = "Dr Prof Professor".split()
# Capitalised words that may follow a name but are none: days and months.
_DATES = (
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August September October November December"
    " Montag Dienstag Mittwoch Donnerstag Freitag Samstag Sonntag Januar Februar März Mai Juni Juli Oktober Dezember"
).split()

_NAME = r"[^\W\d_a-z][^\W\d_]+"
_GIVEN = "|".join(FEMALE + MALE)
_CAPITALS = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
PATTERN = re.compile(
    rf"""(?P<email>(?<![\w.+-])[\w.+-]*\w@[\w-]+(?:\.[\w-]+)+)
    |(?P<secret>(?<![0-9A-Za-z])(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}})(?![0-9A-Za-z]))
    |(?P<token>(?<!\w)(?:AKIA[0-9A-Z]{{16}}|gh[oprsu]_[0-9A-Za-z]{{36,}})(?!\w))
    |(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w))
    |(?P<ipv6>(?<![\w:])(?=[0-9a-fA-F:]*\d)(?:(?:[0-9a-fA-F]{{1,4}}:){{7}}[0-9a-fA-F]{{1,4}}|(?:[0-9a-fA-F]{{1,4}}:){{1,6}}(?::[0-9a-fA-F]{{1,4}}){{1,6}})(?![\w:]))
    |(?P<iban>(?<!\w)[A-Z]{{2}}\d\d(?:\ ?[0-9A-Z]{{4}}){{3,7}}(?:\ ?[0-9A-Z]{{1,3}})?(?!\w))
    |(?P<ssn>(?<![\w-])\d{{3}}-\d\d-\d{{4}}(?![\w-]))
    |(?P<phone>(?<![\w+])(?:(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)|\d{{2,4}})[ .-]\d{{3,4}}[ .-]\d{{3,4}}|0\d(?:[ .-]\d\d){{4}}
        |(?=\+(?:[ .()-]*\d){{8,15}}(?!\w))\+\d{{1,3}}(?:[ .-]?(?:\(\d{{1,4}}\)|\d+)){{1,7}})(?!\w))
    |(?P<card>(?<!\w)\d(?:[ -]?\d){{12,18}}(?!\w))
    |(?P<person>(?<!\w)(?:(?:{"|".join(FEMALE_TITLES + MALE_TITLES + OTHER_TITLES)})\.?\ {_NAME}(?:\ (?!(?:{"|".join(_DATES)})\b){_NAME})?
        |(?:{_GIVEN})(?:\ (?:{_GIVEN}))?\ (?!(?:{"|".join(_DATES)})\b)[{_CAPITALS}][^\W\d_]+))""",
    re.X,
)
_SEED = re.compile("[0-9@]")
_MENTION = re.compile(rf"(?<!\w){_NAME}(?!\w)")
_TITLES = frozenset(FEMALE_TITLES + MALE_TITLES + OTHER_TITLES)
_BEFORE_NAMES = [t + end for t in FEMALE_TITLES + MALE_TITLES + OTHER_TITLES for end in (" ", ". ")] + [n + " " for n in FEMALE + MALE]
_DIGITS, _LEADING, _HEX, _HEX_UPPER = "0123456789", "123456789", "0123456789abcdef", "0123456789ABCDEF"
_ALPHABETS = [
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àâäáãåèéêëìíîïòóôöõùúûüñç", "ÀÂÄÁÃÅÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜÑÇ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
]
_LETTERS = {c: alphabet for alphabet in _ALPHABETS for c in alphabet}
_ROUNDS = 8


def _shuffled(values: list[int], sizes: list[int], key: bytes, tweak: str) -> list[int]:
    """Keyed permutation of all lists of ``values`` below ``sizes``, by alternating rounds over two halves."""
    half = max(1, len(values) // 2)
    parts = [(sizes[:half], _number(values[:half], sizes[:half])), (sizes[half:], _number(values[half:], sizes[half:]))]
    limits = [_product(s) for s, _ in parts]
    a, b = (n for _, n in parts)
    for i in range(_ROUNDS):
        a = (a + _draw(key, f"{tweak}|{sizes}|{i}|{b}")) % limits[0]
        b = (b + _draw(key, f"{tweak}|{sizes}|{i}'|{a}")) % limits[1]
    return _values(a, parts[0][0]) + _values(b, parts[1][0])


def _draw(key: bytes, message: str) -> int:
    return int.from_bytes(b"".join(blake2b(f"{k}{message}".encode(), key=key).digest() for k in range(1 + len(message) // 128)), "big")


def _product(sizes: list[int]) -> int:
    out = 1
    for s in sizes:
        out *= s
    return out


def _number(values: list[int], sizes: list[int]) -> int:
    out = 0
    for v, s in zip(values, sizes):
        out = out * s + v
    return out


def _values(number: int, sizes: list[int]) -> list[int]:
    out = []
    for s in reversed(sizes):
        number, v = divmod(number, s)
        out.append(v)
    return out[::-1]


def _text(value: str, key: bytes, tweak: str, alphabet: Callable[[int, str], str | None]) -> str:
    """Permute the characters that have an alphabet; the others keep their place."""
    spots = [(i, a) for i, c in enumerate(value) if (a := alphabet(i, c)) and c in a]
    moved = _shuffled([a.index(value[i]) for i, a in spots], [len(a) for _, a in spots], key, tweak) if spots else []
    out = list(value)
    for (i, a), v in zip(spots, moved):
        out[i] = a[v]
    return "".join(out)


def _letters_and_digits(_: int, c: str) -> str | None:
    return _DIGITS if c in _DIGITS else _LETTERS.get(c)


def _checksum(digits: str) -> int:
    """Last digit that makes a card number valid after ``digits``."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _card(value: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", value)
    valid = _checksum(digits[:-1]) == int(digits[-1])
    if valid:
        body = _text(digits[:-1], key, "card", lambda i, c: _LEADING if i == 0 and c != "0" else _DIGITS)
        moved = body + str(_checksum(body))
    else:
        # Stay among invalid numbers, so that none meets a valid one's surrogate.
        moved = digits
        while moved == digits or _checksum(moved[:-1]) == int(moved[-1]):
            moved = _text(moved, key, "number", lambda i, c: _LEADING if i == 0 and c != "0" else _DIGITS)
            if moved == digits:
                break
    rest = iter(moved)
    return re.sub(r"\d", lambda _: next(rest), value)


def _person(value: str, key: bytes) -> str:
    """Titles stay; each name has one surrogate wherever it stands, and listed given names one of their gender."""
    out = []
    for name in value.split(" "):
        if not out and name.rstrip(".") in _TITLES:
            out.append(name)
            continue
        listed = next((names for names in (FEMALE, MALE) if name in names), None)
        if listed:
            out.append(listed[_shuffled([listed.index(name)], [len(listed)], key, "given")[0]])
            continue
        moved = _text(name, key, "name", _letters_and_digits)
        while moved in FEMALE or moved in MALE:
            moved = _text(moved, key, "name", _letters_and_digits)
        out.append(moved)
    return " ".join(out)


def _iban(value: str, key: bytes) -> str:
    """Country, format and validity stay: the check digits follow the new number if they were right."""
    plain = value.replace(" ", "")

    def check(number: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in number + plain[:2] + '00')) % 97:02d}"

    body = _text(plain[4:], key, "iban", _letters_and_digits)
    rest = iter(plain[:2] + (check(body) if check(plain[4:]) == plain[2:4] else plain[2:4]) + body)
    return "".join(c if c == " " else next(rest) for c in value)


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """Replacement of an entity: of the same type and format, and different for different entities."""
    if kind == "email":
        local, _, domain = value.rpartition("@")
        host, dot, top = domain.rpartition(".")
        return f"{_text(local, key, 'local', _letters_and_digits)}@{_text(host, key, 'host', _letters_and_digits)}{dot}{top}"
    if kind == "ip":
        return ".".join(map(str, _shuffled([int(x) for x in value.split(".")], [256] * 4, key, "ip")))
    if kind == "secret":
        return _text(value, key, "secret", lambda _, c: _HEX_UPPER if value.upper() == value else _HEX)
    if kind == "token":
        return value[:4] + _text(value[4:], key, "token", _letters_and_digits)
    if kind == "ipv6":
        return _text(value, key, "ipv6", lambda _, c: _DIGITS if c in _DIGITS else _HEX[10:] if c in _HEX else _HEX_UPPER[10:])
    if kind == "iban":
        return _iban(value, key)
    if kind == "ssn":
        return _text(value, key, "ssn", lambda _, c: _DIGITS)
    if kind == "phone":
        start = re.match(r"\+\d{1,3}(?=\D)", value)
        fixed = start.end() if start else 0
        return value[:fixed] + _text(value[fixed:], key, "phone", lambda i, c: None if c not in _DIGITS or (i == 0 and c == "0") else _DIGITS if c == "0" else _LEADING)
    return _card(value, key) if kind == "card" else _person(value, key)


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with every entity replaced, and how many there were.

    Names found anywhere in the text are also replaced where they stand alone,
    each by the same surrogate. No entity spans lines, and most lines have
    nothing that one starts from.
    """
    named = any(t in text for t in _BEFORE_NAMES)
    if not named and not _SEED.search(text):
        return text, 0
    lines, total = text.split("\n"), 0
    found = [list(PATTERN.finditer(line)) if named or _SEED.search(line) else [] for line in lines]
    names: dict[str, str] = {}
    for m in (m for row in found for m in row if m.lastgroup == "person"):
        for old, new in zip(m.group().split(" "), surrogate("person", m.group(), key).split(" ")):
            if old.rstrip(".") not in _TITLES:
                names.setdefault(old, new)
    for i, (line, row) in enumerate(zip(lines, found)):
        if not row and not names:
            continue
        out, at = [], 0
        for m in [*row, None]:
            between = line[at : m.start() if m else len(line)]
            if names:
                total += sum(w in names for w in _MENTION.findall(between))
                between = _MENTION.sub(lambda w: names.get(w.group(), w.group()), between)
            out.append(between)
            if m:
                value = m.group()
                out.append(" ".join(names.get(w, w) for w in value.split(" ")) if m.lastgroup == "person" else surrogate(m.lastgroup, value, key))
                at = m.end()
                total += 1
        lines[i] = "".join(out)
    return "\n".join(lines), total


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of replacements in ``n_entities``.

    NULL texts stay NULL, with none. ``key`` is a secret of up to 64 bytes:
    whoever has it can tell which surrogate stands for which entity.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [(None, 0) if t is None else replace_entities(t, key) for t in texts.to_pylist()]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())]

    return with_text_columns(docs, text, f"`{text}` string, n_entities long", compute)
