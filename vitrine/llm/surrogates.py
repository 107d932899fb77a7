"""Replacing personal data by surrogates of the same kind and format.

E-mail addresses, phone, card, account and social security numbers, IP addresses,
access keys and titled person names are found by pattern; once a name is found,
later mentions of its parts in the same text are too. Every surrogate comes from
a keyed, reversible scrambling within the entity's own format: a digit stays a
digit, a letter keeps its case and script, an octet stays an octet. Listed given
names become others of their gender. In other names each letter keeps its kind
of sound, and a last vowel, which often shows the gender, stays itself. Scrambling is one-to-one
and leaves nothing as it was, so the same entity always gets the same surrogate,
another one than itself, and two entities never share one, on any number of
machines and without a shared table. ``collisions`` checks this on real data.
"""

from __future__ import annotations

import hashlib
import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import slices

#: The part of an address before the @ has 64 characters at most and a domain 127 labels, which keeps the search linear in long unbroken texts.
_PATTERN = regex.compile(r"""
    (?P<email>[\p{L}\p{N}._%+-]{0,63}[\p{L}\p{N}_%+-]@(?:[\p{L}\p{N}-]{1,63}\.){1,126}\p{L}{2,})
  | (?P<secret>(?<![\p{L}\p{N}])(?:(?:sk|pk|rk)[-_](?:live[-_]|test[-_]|proj-)?|AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-)(?=[A-Za-z_-]{0,200}[0-9])[A-Za-z0-9_-]{16,})
  | (?P<iban>(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![\p{L}\p{N}]))
  | (?P<token>(?<![\p{L}\p{N}])(?=[a-fA-F]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}]))
  | (?P<ip>(?<![\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![\p{N}]|\.\p{N})
      |(?<![\p{L}\p{N}:.])(?=[a-fA-F:]*[0-9])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6}
        |(?:[0-9a-fA-F]{1,4}:){2,7}:)(?![\p{L}\p{N}]|:[\p{L}\p{N}:]))
  | (?P<card>(?<![\p{L}\p{N}])(?:[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![\p{L}\p{N}]))
  | (?P<ssn>(?<![\p{L}\p{N}.,/-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}]|-[0-9]))
  | (?P<phone>(?<![\p{L}\p{N}+])(?:\+|00)33[ .-]?(?:\(0\)[ ]?)?[1-9](?:[ .-]?[0-9]{2}){4}(?![\p{L}\p{N}])
      |(?<![\p{L}\p{N}+])(?:\+|00)34[ .-]?[6-9](?:[ .-]?[0-9]){8}(?![\p{L}\p{N}])
      |(?<![\p{L}\p{N}+])(?:\+|00)(?:49|4[1345]|3[0-9]|351)[ .-]?(?:\(0\)[ ]?)?[1-9][0-9]{0,4}(?:[ ./-]{1,3}[0-9]{2,9}){1,4}(?![\p{L}\p{N}])
      |(?<![\p{L}\p{N}+])\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}(?![\p{L}\p{N}])
      |(?<![\p{L}\p{N}])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\p{L}\p{N}])
      |(?<![\p{L}\p{N}+])\+[1-9](?:[ ./()-]{0,2}[0-9]){6,14}(?![\p{L}\p{N}])
      |(?<![\p{L}\p{N}+.,/-])0[1-9](?:(?:[ ][0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4}|[0-9]{8})(?![\p{L}\p{N}])
      |(?<![\p{L}\p{N}+.,/-])(?:\(0[1-9][0-9]{1,3}\)[ ]?|0[1-9][0-9]{1,3}(?:[ ]?[/-][ ]?|[ ]))
        (?:[1-9][0-9]{4,8}|[1-9][0-9]{1,2}(?:[ -][0-9]{2,3}){1,3}|[0-9]{3,4}[ -][0-9]{4})(?![\p{L}\p{N}])
      |(?<![\p{L}\p{N}+.,/-]|[0-9][ ])[6-9][0-9]{2}(?:(?:[ ][0-9]{2}){3}|(?:\.[0-9]{2}){3}|(?:-[0-9]{2}){3}|(?:-[0-9]{3}){2})(?![\p{L}\p{N}]|[ ][0-9]))
  | (?P<name>(?<=(?<!\p{L})(?:Mrs?\.?|Ms\.?|Dr\.?|Prof\.?|Herrn?|Frau|Señora?|Sra?\.?|Madame|Monsieur|Mme\.?)[ ])
      \p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2})
""", regex.VERBOSE)

#: What stays of a phone number: the country, or the first digits that tell a national form from the others.
_PHONE_CODE = regex.compile(r"""
    \+[0-9]{1,3}(?:[ ]?\(0\)|(?=[ .(-]))
  | (?!\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$)(?:00[1-9][0-9](?:[ ]?\(0\))?|\(?0[1-9]|[6-9](?=[0-9]{2}[ .-][0-9]{2,3}[ .-]))
  |""", regex.VERBOSE)

_SECRET_PREFIX = re.compile(r"(?:sk|pk|rk)[-_](?:live[-_]|test[-_]|proj-)?|AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-")
_WORD, _CAPITALISED = regex.compile(r"\p{L}+"), regex.compile(r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+(?![\p{L}\p{N}])")

#: Every entity needs one of these signs; most texts have none and are passed on at once.
_SIGN = re.compile("[0-9@]")
_TITLES = ("Mr", "Ms", "Dr", "Prof", "Herr", "Frau", "Señor", "Sr", "Madame", "Monsieur", "Mme")

#: Common given names, by gender.
GIVEN_NAMES = {
    "female": ["Alice", "Anna", "Camille", "Carmen", "Claire", "Elena", "Emma", "Greta", "Helga", "Ines", "Julia", "Laura", "Lucia", "Marie", "Sarah", "Sophie"],
    "male": ["Carlos", "David", "Diego", "Felix", "Hans", "Henri", "Jacques", "James", "Javier", "John", "Karl", "Louis", "Michael", "Pablo", "Peter", "Thomas"],
}
_GENDER = {name: names for names in GIVEN_NAMES.values() for name in names}
_VOWELS = frozenset("aeiouαεηιουωаеиоуыэюяієѣ")
#: Consonants that take each other's place in names, so that a new name can be pronounced.
_ALIKE = ("lmnr", "bcdfgkpt", "sz", "hjvw", "qxy")
#: Letters of European scripts beyond ASCII.
_LETTERS = [chr(c) for span in ((0xC0, 0x180), (0x386, 0x3CF), (0x400, 0x460), (0x531, 0x587)) for c in range(*span)]


def _sound(letter: str) -> str:
    """Kind of sound: "vowel", a group of consonants, or nothing."""
    plain = unicodedata.normalize("NFD", letter.lower())[0]
    return "vowel" if plain in _VOWELS else next((group for group in _ALIKE if plain in group), "")


def _places(apart: Callable[[str], object]) -> dict[str, tuple[str, int]]:
    """The alphabet of each digit and letter, and its place there. Only what has the same script, case and value of ``apart`` is exchanged."""
    alphabets = {}
    for c in [*string.digits, *string.ascii_letters, *_LETTERS]:
        if (kind := unicodedata.category(c)) in ("Nd", "Lu", "Ll"):
            alphabets.setdefault((unicodedata.name(c).split()[0] if kind != "Nd" else "", c.isascii(), kind, apart(c)), []).append(c)
    return {c: ("".join(a), i) for a in alphabets.values() for i, c in enumerate(a)}


_PLACE, _NAME_PLACE = _places(lambda c: None), _places(_sound)


def _mixed(values: list[int], sizes: list[int], key: bytes, kind: str, sign: int) -> list[int]:
    """Shifts each half in turn by amounts drawn from the other half; ``sign`` -1 undoes what 1 does."""
    values, half = list(values), len(values) // 2
    for step in range(6)[::sign]:
        moved, source = (range(half), values[half:]) if step % 2 else (range(half, len(values)), values[:half])
        seed = hashlib.blake2b(repr((kind, step, sizes, source)).encode(), key=key).digest()
        for n, i in enumerate(moved):
            if n % 16 == 0:
                drawn = hashlib.blake2b(n.to_bytes(8), key=seed).digest()
            values[i] = (values[i] + sign * int.from_bytes(drawn[4 * (n % 16):4 * (n % 16) + 4])) % sizes[i]
    return values


def scramble(values: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed one-to-one mapping of number lists, where each number stays below its size and no list stays itself.

    The keyed order puts all lists in a circle, and each is mapped to the next.
    """
    at = _mixed(values, sizes, key, kind, 1)
    for i, size in enumerate(sizes):
        at[i] = (at[i] + 1) % size
        if at[i]:
            break
    return _mixed(at, sizes, key, kind, -1)


def _letters(text: str, key: bytes, kind: str, place: dict[str, tuple[str, int]] = _PLACE) -> str:
    """Scrambles all digits and letters of known alphabets and keeps everything else."""
    at = [i for i, c in enumerate(text) if c in place]
    new, out = scramble([place[text[i]][1] for i in at], [len(place[text[i]][0]) for i in at], key, kind), list(text)
    for i, v in zip(at, new, strict=True):
        out[i] = place[text[i]][0][v]
    return "".join(out)


def _hex(text: str, key: bytes, kind: str) -> str:
    digits = string.hexdigits[:16] if text == text.lower() else "0123456789ABCDEF"
    return _letters(text, key, kind, {c: (digits, i) for i, c in enumerate(digits)})


def _check_digit(digits: str) -> int:
    """Luhn digit that completes a card number."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _email(text: str, key: bytes) -> str:
    user, _, domain = text.rpartition("@")
    labels = domain.split(".")
    if labels[-2] != "example":  # reserved names belong to nobody and stay
        labels[:-1] = _letters(".".join(labels[:-1]), key, "domain").split(".")
    return f"{_letters(user, key, f'email {domain}')}@{'.'.join(labels)}"


def _card(text: str, key: bytes) -> str:
    digits = [c for c in text if c in string.digits]
    brand = 2 if len(digits) == 15 else 0  # cards of this length are known by their first digits
    body = "".join(digits[:brand]) + _letters("".join(digits[brand:-1]), key, "card")
    shift = int(digits[-1]) - _check_digit("".join(digits[:-1]))  # valid numbers stay valid
    new = iter(f"{body}{(_check_digit(body) + shift) % 10}")
    return "".join(next(new) if c in string.digits else c for c in text)


def _phone(text: str, key: bytes) -> str:
    code = _PHONE_CODE.match(text)[0]
    return code + _letters(text[len(code):], key, f"phone {code}")


def _ip(text: str, key: bytes) -> str:
    if ":" in text:
        return _letters(text, key, "ip6", {c: (a, i) for a in (string.digits, "abcdef", "ABCDEF") for i, c in enumerate(a)})
    return ".".join(map(str, scramble([int(x) for x in text.split(".")], [256] * 4, key, "ip")))


def _iban(text: str, key: bytes) -> str:
    """The country stays, and a valid number stays valid."""
    def check(body: str) -> int:
        return 98 - int("".join(str(int(c, 36)) for c in f"{body}{text[:2]}00" if c != " ")) % 97

    body = _letters(text[4:], key, f"iban {text[:2]}")
    return f"{text[:2]}{(check(body) + int(text[2:4]) - check(text[4:])) % 100:02d}{body}"


def _secret(text: str, key: bytes) -> str:
    prefix = _SECRET_PREFIX.match(text)[0]
    return prefix + _letters(text[len(prefix):], key, f"secret {prefix}")


def _name_part(word: str, key: bytes) -> str:
    if word in _GENDER:
        names = _GENDER[word]
        order = sorted(names, key=lambda n: hashlib.blake2b(n.encode(), key=key).digest())
        return order[(order.index(word) + 1) % len(order)]
    body, end = (word[:-1], word[-1]) if _sound(word[-1]) == "vowel" else (word, "")
    while True:
        body = _letters(body, key, f"name {end}", _NAME_PLACE)
        if body + end not in _GENDER:  # listed names are given to listed names only
            return body + end


def _name(text: str, key: bytes) -> str:
    return _WORD.sub(lambda m: _name_part(m[0], key), text)


_REPLACE: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "card": _card, "phone": _phone, "name": _name, "ip": _ip, "iban": _iban, "secret": _secret,
    "ssn": lambda t, key: _letters(t, key, "ssn"), "token": lambda t, key: _hex(t, key, "token"),
}


@lru_cache(maxsize=4096)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The entity that stands for ``text``."""
    return _REPLACE[kind](text, key)


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and (kind, entity, surrogate) for each place, in order."""
    if not _SIGN.search(text) and not any(title in text for title in _TITLES):
        return text, []
    entities = [(m.start(), m.end(), next(k for k in _REPLACE if m[k])) for m in _PATTERN.finditer(text)]
    names = {word for start, end, kind in entities if kind == "name" for word in _WORD.findall(text[start:end])}
    if names:  # parts of these names elsewhere in the text, outside other entities
        between = zip([0, *(end for _, end, _ in entities)], [*(start for start, _, _ in entities), len(text)], strict=True)
        entities += [(m.start(), m.end(), "name") for start, end in list(between) for m in _CAPITALISED.finditer(text, start, end) if m[0] in names]
    out, found, at = [], [], 0
    for start, end, kind in sorted(entities):
        found.append((kind, text[start:end], surrogate(kind, text[start:end], key)))
        out += text[at:start], found[-1][2]
        at = end
    return "".join([*out, text[at:]]), found


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in text, and the array column entities (kind, entity, surrogate).

    Null texts stay null and have no entities. Keep the key secret: with it the
    scrambling can be undone.
    """
    docs, secret = docs.drop("entities"), hashlib.blake2b(key.encode()).digest()[:32]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("entity", pa.string()), ("surrogate", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                new = [(None, []) if t is None else replace_entities(t, secret) for t in part.column("text").to_pylist()]
                columns = dict(zip(part.schema.names, part.columns, strict=True)) | {
                    "text": pa.array([t for t, _ in new], pa.string()),
                    "entities": pa.array([[dict(zip(("kind", "entity", "surrogate"), e, strict=True)) for e in found] for _, found in new], kind)}
                yield pa.record_batch(list(columns.values()), list(columns))

    empty = docs.withColumn("entities", F.array().cast("array<struct<kind:string,entity:string,surrogate:string>>"))
    return docs.mapInArrow(run, empty.schema)


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity, or entities with more than one surrogate; none are expected."""
    pairs = replaced.select(F.explode("entities").alias("e")).select("e.*").distinct()
    shared = pairs.groupBy("kind", F.col("surrogate").alias("value")).agg(F.count("*").alias("n"))
    split = pairs.groupBy("kind", F.col("entity").alias("value")).agg(F.count("*").alias("n"))
    return shared.union(split).where("n > 1")
