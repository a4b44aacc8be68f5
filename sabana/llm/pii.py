"""Personal data replaced by surrogates of the same kind and form.

Every entity is read as a number in the space of all strings of its form (its
digits, letters and separators in the same places), and a keyed permutation of
that space names its surrogate.  A permutation maps different entities to
different surrogates and never maps one to itself, so a person's mentions stay
linked across a corpus and no table of replacements has to be kept or shared.

Whoever has the key can undo the replacements.  Each run makes a secret one of
its own, unless the session names one to keep several runs consistent.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.common import read, whole_text

#: The session setting that may hold the key.
KEY_SETTING = "spark.sabana.surrogateKey"

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
HEX = "0123456789abcdef"

#: Letters that stand for each other in names, so that a surrogate can be read aloud.
NAME_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")

#: Given names by gender and script; a listed name is replaced by another of its list.
GIVEN_NAMES = (
    "James John Robert Michael David William Richard Joseph Thomas Charles Daniel Matthew Anthony Mark Paul Steven Andrew "
    "Kevin Brian George Edward Peter Carlos Juan Luis Miguel Javier Diego Pierre Jean Michel Hans Karl Stefan Klaus Wolfgang".split(),
    "Mary Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Emily Michelle Amanda Laura Anna Julia "
    "Emma Olivia Sophie Maria Carmen Lucia Isabel Elena Marie Claire Camille Nathalie Ingrid Petra Sabine Monika Ursula Heike".split(),
    "Иван Алексей Дмитрий Сергей Николай Павел Андрей Михаил".split(),
    "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
)

#: Forms of address that announce a name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Señor", "Señora", "Monsieur", "Madame", "Г-н", "Г-жа")

#: Words that come before the speaker's own name.
INTRODUCTIONS = ("name is", "Name:", "me llamo", "m'appelle", "heiße", "зовут")

EMAIL = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
CARD = re.compile(r"(?<![\w.-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])")
IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
IPV4 = re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)")
PHONE = re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\w)")
SOCIAL_SECURITY = re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")
SECRET = re.compile(r"""(?i)\b(?:token|api[_-]?key|secret|passw(?:or)?d)\b["']?\s*[=:]\s*["']?([A-Za-z0-9_+/=-]{8,})|\b((?:AKIA|ghp_|sk-)[A-Za-z0-9]{16,})""")
WORD = r"[^\W\d_]+(?:[-'][^\W\d_]+)*"
NAME = re.compile(rf"(?:\b(?:{'|'.join(TITLES)})\.?|(?:{'|'.join(INTRODUCTIONS)})) ({WORD}(?: {WORD})?)")
FULL_NAME = re.compile(rf"\b((?:{'|'.join(name for names in GIVEN_NAMES for name in names)}) {WORD})")


def _noise(key: str, number: int, size: int) -> int:
    return int.from_bytes(hashlib.blake2b(f"{key}/{number}".encode(), digest_size=16 + size.bit_length() // 8).digest()) % size


def permute(number: int, size: int, key: str, inverse: bool = False) -> int:
    """A keyed permutation of ``range(size)``: Feistel rounds over two digits of mixed radix."""
    low = isqrt(size - 1) + 1
    high = -(-size // low)
    while True:
        a, b = divmod(number, low)
        for turn in reversed(range(8)) if inverse else range(8):
            sign = -1 if inverse else 1
            if turn % 2:
                a = (a + sign * _noise(f"{key}/{turn}", b, high)) % high
            else:
                b = (b + sign * _noise(f"{key}/{turn}", a, low)) % low
        number = a * low + b
        if number < size:
            return number


def successor(number: int, size: int, key: str) -> int:
    """The next element of one keyed cycle through ``range(size)``; another one unless ``size`` is 1."""
    return permute((permute(number, size, key) + 1) % size, size, key, inverse=True)


def same_form(text: str, alphabets: tuple[str, ...], key: str) -> str:
    """Another string in which each letter comes from the same alphabet and case; other characters stay.

    The mapping is one to one among strings of a form, whatever their case.
    """
    places = [next((a for a in alphabets if c in a), "") for c in text.lower()]
    form, number, size = "".join(a[0] if a else c for a, c in zip(places, text.lower(), strict=True)), 0, 1
    for alphabet, c in zip(places, text.lower(), strict=True):
        if alphabet:
            number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    number, out = successor(number, size, f"{key}/{form}"), []
    for alphabet, c in zip(reversed(places), reversed(text), strict=True):
        if alphabet:
            number, at = divmod(number, len(alphabet))
            c = alphabet[at].upper() if c.isupper() else alphabet[at]
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _card(text: str, key: str) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + same_form(digits[1:-1], (DIGITS,), f"card{key}/{digits[0]}")
    new = iter(body + luhn_digit(body))
    return "".join(next(new) if c.isdigit() else c for c in text)


def _ipv4(text: str, key: str) -> str:
    number = successor(int.from_bytes(bytes(map(int, text.split(".")))), 1 << 32, f"ip{key}")
    return ".".join(map(str, number.to_bytes(4)))


def _phone(text: str, key: str) -> str:
    code = re.match(r"\+\d{1,3}(?=\D)|", text).group()
    return code + same_form(text[len(code) :], (DIGITS,), f"phone{key}")


def _email(text: str, key: str) -> str:
    name, _, host = text.rpartition("@")
    host, _, top = host.rpartition(".")
    return f"{same_form(name, (LOWER, DIGITS), f'mail{key}')}@{same_form(host, (LOWER, DIGITS), f'host{key}')}.{top}"


def _iban(text: str, key: str) -> str | None:
    packed = text.replace(" ", "")
    if int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 != 1:
        return None
    body = same_form(packed[4:], (DIGITS, LOWER), f"iban{key}/{packed[:2]}")
    new = iter(packed[:2] + f"{98 - int(''.join(str(int(c, 36)) for c in body + packed[:2] + '00')) % 97:02}" + body)
    return "".join(next(new) if c != " " else c for c in text)


def _secret(text: str, key: str) -> str:
    alphabets = (HEX,) if re.fullmatch("[0-9a-f]+", text) else (LOWER, DIGITS)
    prefix = re.match("AKIA|ghp_|sk-|", text).group()
    return prefix + same_form(text[len(prefix) :], alphabets, f"secret{key}")


def _name(text: str, key: str) -> str | None:
    """Each capitalised part of a name by itself, so that a surname alone keeps its surrogate."""
    parts = text.split(" ")
    kept = next((i for i, p in enumerate(parts) if not p[0].isupper()), len(parts))
    if not kept:
        return None
    out = []
    for part in parts[:kept]:
        for names in GIVEN_NAMES:
            if part in names:
                part = names[successor(names.index(part), len(names), f"given{key}")]
                break
        else:
            # In many languages the end of a name tells the gender, so longer names keep theirs.
            cut = max(len(part) - 2, 4) if len(part) > 4 else len(part)
            end, part = part[cut:], part[:cut]
            part = same_form(part, NAME_LETTERS, f"name{key}/{end.lower()}")
            while any(part + end in names for names in GIVEN_NAMES):
                part = same_form(part, NAME_LETTERS, f"name{key}/{end.lower()}")
            part += end
        out.append(part)
    return " ".join(out + parts[kept:])


def _full_name(text: str, key: str) -> str | None:
    """A known given name counts without a title if a capitalised word follows."""
    return _name(text, key) if text.split(" ")[1][0].isupper() else None


#: (kind, what a text must hold for it, pattern, surrogate), in order of precedence.
KINDS: tuple[tuple[str, tuple[str, ...], re.Pattern, Callable[[str, str], str | None]], ...] = (
    ("secret", ("=", ":", "AKIA", "ghp_", "sk-"), SECRET, _secret),
    ("email", ("@",), EMAIL, _email),
    ("iban", (), IBAN, _iban),
    ("card", (), CARD, _card),
    ("ip", (".",), IPV4, _ipv4),
    ("phone", (), PHONE, _phone),
    ("social security number", ("-",), SOCIAL_SECURITY, lambda text, key: same_form(text, (DIGITS,), f"ssn{key}")),
    ("name", (*TITLES, *INTRODUCTIONS), NAME, _name),
    ("full name", (), FULL_NAME, _full_name),
)

_WORD = re.compile(WORD)
_DIGIT = re.compile(r"\d\D{0,2}\d")


@lru_cache(maxsize=100_000)
def surrogate(kind: str, entity: str, key: str) -> str | None:
    """The surrogate of an entity, or none if it is not one after all (a wrong check digit, say)."""
    return next(make for name, _, _, make in KINDS if name == kind)(entity, key)


def entities(text: str, key: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, surrogate) of all entities of a whole text, in order, without overlaps.

    Once a name is known, each of its capitalised parts is replaced wherever it stands.
    """
    found: list[tuple[int, int, str, str]] = []
    taken = bytearray(len(text))
    numbers = bool(_DIGIT.search(text))
    for kind, signs, pattern, _ in KINDS:
        if (kind in ("iban", "card", "ip", "phone", "social security number") and not numbers) or (signs and not any(s in text for s in signs)):
            continue
        for m in pattern.finditer(text):
            start, end = m.span(m.lastindex or 0)
            if 1 not in taken[start:end]:
                new = surrogate(kind, text[start:end], key)
                if new is not None:
                    found.append((start, end, "name" if kind == "full name" else kind, new))
                    taken[start:end] = b"\x01" * (end - start)
    names = {part for start, end, kind, _ in found if kind == "name" for part in text[start:end].split(" ") if part[0].isupper() and len(part) > 2}
    if names:
        for m in _WORD.finditer(text):
            if m.group() in names and 1 not in taken[m.start() : m.end()]:
                found.append((*m.span(), "name", surrogate("name", m.group(), key)))
    return sorted(found)


def replace_entities(text: str, key: str) -> tuple[str, int]:
    """A whole text with surrogates for its entities, and their number."""
    parts, at, found = [], 0, entities(text, key)
    for start, end, _, new in found:
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), len(found)


def surrogate_key(spark: SparkSession) -> str:
    """The key that the session names, or else a new secret one."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def replaced(text: Column, key: str) -> Column:
    """A struct of the text with surrogates and the number of entities; null stays null."""

    @F.pandas_udf("text string, n_entities int")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([(None, 0) if t is None else replace_entities(t, key) for t in texts], columns=["text", "n_entities"])

    return both(text)


def entity_table(docs: DataFrame, key: str) -> DataFrame:
    """kind, entity, surrogate and mentions over all documents, for review and collision checks."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame([(k, t[s:e], new) for t in part["text"] for s, e, k, new in entities(t, key)], columns=["kind", "entity", "surrogate"])

    found = docs.select(whole_text("text").alias("text")).mapInPandas(rows, "kind string, entity string, surrogate string")
    return found.groupBy("kind", "entity", "surrogate").agg(F.count(F.lit(1)).alias("mentions"))


def collisions(table: DataFrame) -> DataFrame:
    """Surrogates that stand for several entities of an entity table; case aside, there are none."""
    return table.groupBy("kind", "surrogate").agg(F.countDistinct(F.lower("entity")).alias("entities")).where("entities > 1")


def anonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with surrogates in its texts; all rows and other columns stay, ``n_chars`` is brought up to date."""
    out = docs.withColumn("text", replaced(F.col("text"), key or surrogate_key(docs.sparkSession))["text"])
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities it held."""
    out = read(spark, folder, "documents").select("doc_id", replaced(F.col("text"), surrogate_key(spark)).alias("new"))
    return out.select("doc_id", "new.text", "new.n_entities")
