"""Find personal data in texts by expanding anchors.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, address schemes and
cues such as ``iban``, in whatever case. From each anchor a small parser looks only at the characters around it
and decides where the item starts and ends and whether it is valid. Kinds found:

- ``email``: a mail address.
- ``ip``: four dotted numbers of at most 255.
- ``card``: 14 to 19 digits, singly spaced or hyphenated, with a right check digit.
- ``phone``: ``+`` and 10 to 15 digits, with the usual punctuation.
- ``login``: an address that carries a user name, such as ``ftp://user:word@host/``.
- ``account``: the identifier after a cue such as ``iban`` or ``account number``, or a bank account
  number anywhere whose check digits are right.
- ``secret``: the value given to a name such as ``password`` or ``api_key``, an access key id, or a
  private key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.words import release_memory
from gatehouse.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "secret")

SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://", "postgres://", "mysql://")
CUES = ("iban", "account number", "account no", "passport", "ssn", "social security")
SECRET_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey", "api-key")

# Repetition is possessive throughout: no pattern steps back, so each runs in linear time.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]++")
_LOGIN = re.compile(r"[^\s/@:]++(?::[^\s/@]*+)?@[A-Za-z0-9.-]++(?::[0-9]++)?")
# At most 34 characters, the length of the longest bank account number, in groups.
_ACCOUNT = re.compile(r"(?: ?(?i:is|no\.?|number|#))?[ :#=]{1,3}"
                      r"((?=[A-Z0-9 -]{0,9}[0-9]{2})[A-Z0-9]{2,34}(?:[ -][A-Z0-9]{2,4}){0,8})\b")
_BANK_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ASSIGNED = re.compile(r"""["']?+ *+[:=] *+["']?+([A-Za-z0-9+/_.=-]{6,}+)""")
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}+")
_PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}-----)?")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


class Span(NamedTuple):
    """Part of a text, in code points; ``end`` is exclusive."""

    start: int
    kind: int  # position in KINDS
    end: int


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    for name in SECRET_NAMES:
        found.add_word(name, ("secret name", len(name)))
    found.add_word("akia", ("access key", 4))
    found.add_word("-----begin ", ("private key", 11))
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _ip_valid(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _card_valid(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _bank_account_valid(text: str) -> bool:
    """Whether the number leaves 1 when divided by 97, its first four characters moved to the end."""
    plain = text.replace(" ", "")
    digits = "".join(str(int(c, 36)) for c in plain[4:] + plain[:4])
    return 15 <= len(plain) <= 34 and int(digits) % 97 == 1


def find_spans(text: str) -> list[Span]:
    """All personal data of a text, by start and then kind.

    Items of one kind never overlap: each is read from the leftmost place where it can start,
    as far as it goes, and one that proves invalid is passed over whole.
    """
    spans: list[Span] = []
    mail_from = ip_from = card_from = phone_from = account_from = secret_from = digits_to = 0
    # The dotted capital I is the one character that lower() makes longer.
    for last, (what, length) in _anchors().iter(text.replace("\u0130", " ").lower()):
        at = last - length + 1
        if what == "digit":
            if at >= ip_from and at >= digits_to:  # first of a run of digits
                if match := _IP.match(text, at):
                    ip_from = match.end()
                    if _ip_valid(match[0]):
                        spans.append(Span(at, 1, ip_from))
                if (at - 2 >= account_from and not text[at - 3:at - 2].isalnum()
                        and (match := _BANK_ACCOUNT.match(text, at - 2)) and _bank_account_valid(match[0])):
                    account_from = match.end()
                    spans.append(Span(at - 2, 5, account_from))
                digits_to = at + 1
                while digits_to < len(text) and "0" <= text[digits_to] <= "9":
                    digits_to += 1
            if at >= card_from and (match := _CARD.match(text, at)):
                card_from = match.end()
                if _card_valid(match[0]):
                    spans.append(Span(at, 2, card_from))
        elif what == "at":
            start = at
            while start > mail_from and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                mail_from = match.end()
                spans.append(Span(start, 0, mail_from))
        elif what == "plus":
            if at >= phone_from and (match := _PHONE.match(text, at)):
                number = match[0].rstrip(" ().-")
                if len(number) > 3:  # a shorter one is no match, so a later plus may start one
                    phone_from = at + len(number)
                    if 10 <= sum(c.isdigit() for c in number) <= 15:
                        spans.append(Span(at, 3, phone_from))
        elif what == "scheme":
            if match := _LOGIN.match(text, last + 1):
                spans.append(Span(at, 4, match.end()))
        elif what == "secret name":
            if at >= secret_from and (match := _ASSIGNED.match(text, last + 1)):
                secret_from = match.end()
                if re.search("[0-9]", match[1]):  # else it is more likely a word of the sentence
                    spans.append(Span(match.start(1), 6, secret_from))
        elif what in ("access key", "private key"):
            key = _ACCESS_KEY if what == "access key" else _PRIVATE_KEY
            if at >= secret_from and (match := key.match(text, at)):
                secret_from = match.end()
                spans.append(Span(at, 6, secret_from))
        elif at >= account_from and not text[at - 1:at].isalnum():
            if match := _ACCOUNT.match(text, last + 1):
                account_from = match.end()
                spans.append(Span(match.start(1), 5, account_from))
    return sorted(spans)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


_FOUND = T.StructType([*(T.StructField(f"n_{kind}", T.LongType()) for kind in BASE_KINDS),
                       T.StructField("n_items", T.LongType()),
                       T.StructField("base", T.StringType()), T.StructField("spans", T.StringType())])


@F.arrow_udf(_FOUND)
def _personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = [find_spans(t.as_py() or "") for t in texts]
        counts = [pa.array([sum(s.kind == k for s in spans) for spans in found], pa.int64())
                  for k in range(len(BASE_KINDS))] + [pa.array([len(spans) for spans in found], pa.int64())]
        base = [_written([s for s in spans if s.kind < len(BASE_KINDS)]) for spans in found]
        yield pa.StructArray.from_arrays(
            [*counts, pa.array(base, pa.string()), pa.array(map(_written, found), pa.string())],
            _FOUND.names)
        release_memory()


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every document: ``doc_id, n_email, n_ip, n_card, n_phone, n_items, base, spans``.

    ``spans`` lists every item as ``kind:start:end`` in code points, ``base`` only those of the
    four kinds that have their own count; ``n_items`` counts all. A null text is treated as an empty one and has none.
    """
    return documents.select("doc_id", _personal_data("text").alias("found")).select(
        "doc_id", "found.*")


@F.arrow_udf(T.StringType())
def mask_personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The text with every item replaced by its kind in angle brackets; null stays null."""
    for texts in batches:
        yield pa.array([t if t is None else mask_text(t) for t in texts.to_pylist()], pa.string())


def mask_text(text: str) -> str:
    """``text`` with its personal data masked; of overlapping items the first one counts."""
    parts, done = [], 0
    for span in find_spans(text):
        if span.start >= done:
            parts += [text[done:span.start], f"<{KINDS[span.kind]}>"]
            done = span.end
        elif span.end > done:
            done = span.end
    return "".join([*parts, text[done:]])


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of all documents, with a digest of the spans of the four counted kinds."""
    return (find_personal_data(read_table(spark, source_dir, "documents"))
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "n_items",
                    F.sha2("base", 256).alias("base_sha256"), "spans"))
