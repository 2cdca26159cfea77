"""Replacing personal data by surrogates that keep type, format and identity.

Found are e-mail addresses, phone numbers, IPv4 addresses, payment card numbers
with a valid check digit, US social security numbers, access tokens, passwords and
keys, and names that follow a title, also where the same text names them again
without it. Not found are phone numbers written as plain digits without a plus,
secrets without a known prefix or an assignment, and people never named with a title.
A surrogate depends on a secret key and on the entity's
normal form, so one person or address has the same surrogate in every document.
Digits stay digits in place, letters keep their case, card numbers their valid
check digit, and names their script and the gender that the title tells.

Distinct entities keep distinct surrogates: all entities of the corpus are
compared, and where two have the same surrogate, or one equals a real entity,
all but one of them draw again until no collision is left.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shipping import share_code

# Titles before a name, with the gender they tell (u: unknown).
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "u", "Prof": "u",
    "Herr": "m", "Herrn": "m", "Frau": "f", "Monsieur": "m", "Madame": "f", "Mme": "f",
    "Señor": "m", "Señora": "f", "Sr": "m", "Sra": "f", "Господин": "m", "Госпожа": "f",
}
# Syllables that surrogate names are built from, by script.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ge ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se ta te to va ve wa".split(),
    "cyrillic": "ба бе бо ва ве га да де до жа за зо ка ко ла ле ло ма ме мо на не но па пе ра ре ро са се та те то ша".split(),
}
ENDINGS = {"latin": {"m": "n", "f": "na", "u": "r", "s": "rd"}, "cyrillic": {"m": "н", "f": "на", "u": "р", "s": "ров"}}

_UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
_PARTICLE = r"(?:von|van|vom|zu|zum|zur|de|del|der|den|des|di|da|dos|du|la|le|ter|ten|bin|ibn|af|av)[ \t]+"
# A capitalised word with inner hyphens and apostrophes, without a possessive s.
_NAME_WORD = rf"(?:[dl]['’]|[ae]l-)?[{_UPPER}][^\W\d_]*(?:['’-](?!s\b)[^\W\d_]+)*"
_TITLE = rf"(?:{'|'.join(TITLES)})\b\.?"

_GAP = r"[\W_]{1,6}"
_SEP = r"[ \t().\-/]{0,3}"
_PHONES = [
    rf"\+1(?:{_SEP}\d){{10}}(?!\d)",
    rf"\+[2-9](?:{_SEP}\d){{6,14}}(?!\d)",
    rf"\+\d{{1,3}}{_GAP}\d{{2,4}}(?:{_GAP}\d{{2,4}}){{1,3}}(?!\d)",
    # National: three, three and four digits, or a leading zero and nine digits or more, but no date.
    r"(?<![\w+.-])(?:1[-. ])?(?:\([2-9]\d\d\)[ -]?|[2-9]\d\d[-. ])[2-9]\d\d[-. ]\d{4}(?![-.]?\d)",
    r"(?<![\w+.,:/-])(?=[(0])(?!\d\d[-/ ]\d\d[-/ ]\d{4}\b)(?=(?:[() /-]{0,3}\d){9})"
    r"\(?0\d{1,4}\)?[ /-]{1,3}\d{2,8}(?:[ -]\d{2,8}){0,4}(?![-.]?\d)",
]
# What a text with a key contains; the pattern says where.
KEY_STARTS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_", "glpat-", "sk-",
              "k_live_", "k_test_", "xox", "hf_", "npm_")
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk-|[sr]k_(?:live|test)_|xox[abeprs]-|hf_|npm_)"
_PATTERNS = {
    "email": r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}",
    "token": r"(?i:api[_-]?key|access[_-]?key|token|secret|password)[\"']?\s*[:=]\s*[\"']?(?P<value>[\w+/-]{16,})",
    "password": r"(?i:password|passwd|passphrase|pwd)[\"']?\s*[:=]\s*[\"']?(?P<word>[^\s\"'<>]{3,}\w)",
    "key": r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|(?!AKIA|ASIA)"
           + _KEY_PREFIX + r"[\w-]{15,}\w)",
    "phone": "|".join(_PHONES),
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "name": rf"\b(?P<title>{_TITLE}(?:[ \t]+{_TITLE})*)[ \t]+"
            rf"(?P<names>(?:{_PARTICLE})*{_NAME_WORD}(?:(?:(?<=\b[{_UPPER}])\.[ \t]*|[ \t]+)(?:{_PARTICLE})*{_NAME_WORD})*)",
}
_FIND = re.compile("|".join(f"(?P<{k}>{p})" for k, p in _PATTERNS.items()))
_NAMES = re.compile(rf"(?<!\w){_NAME_WORD}")
_TRIES_PER_LENGTH = 4


def may_hold_entities(text_col: str) -> Column:
    """False only for texts that no pattern matches: without digit, @, assignment, key prefix or title."""
    parts = [F.contains(F.col(text_col), F.lit(part)) for part in (*KEY_STARTS, *TITLES)]
    return F.coalesce(reduce(or_, parts, F.col(text_col).rlike("[0-9@=:]")), F.lit(False))


def find_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """``(start, end, kind, normal form)`` of every entity, in order."""
    found = list(_find_patterns(text))
    names = {form: kind for _, _, kind, form in sorted(found, key=lambda f: f[2]) if _is_name(kind) and len(form) > 1}
    if not names:
        yield from found
        return
    # People are named again without their title.
    at = 0
    for entity in [*found, (len(text), len(text), "", "")]:
        for m in _NAMES.finditer(text, at, entity[0]):
            form = _name_form(m[0])
            if form in names:
                yield m.start(), m.end(), names[form], form
        if entity[2]:
            yield entity
        at = entity[1]


def _is_name(kind: str) -> bool:
    return kind == "surname" or kind.startswith("given")


def _name_form(name: str) -> str:
    return name.lower().replace("’", "'")


def _find_patterns(text: str) -> Iterator[tuple[int, int, str, str]]:
    for m in _FIND.finditer(text):
        kind = m.lastgroup if m.lastgroup in _PATTERNS else next(k for k in _PATTERNS if m[k])
        if kind == "name":
            genders = [TITLES[t] for t in re.findall(r"[^\W\d_]+", m["title"])]
            gender = next((g for g in genders if g != "u"), "u")
            parts = list(_NAMES.finditer(text, m.start("names"), m.end("names")))
            for part in parts:
                role = f"given-{gender}" if part is not parts[-1] else "surname"
                yield part.start(), part.end(), role, _name_form(part[0])
        elif kind in ("token", "password"):
            group = "value" if kind == "token" else "word"
            is_key = re.fullmatch(_PATTERNS["key"], m[group])
            yield m.start(group), m.end(group), "key" if is_key else "token", m[group].lower()
        elif kind in ("email", "key"):
            yield m.start(), m.end(), kind, m[0].lower()
        elif kind != "card" or _check_sum(m[0]) == 0:
            form = m[0] if kind == "ip" else re.sub(r"\D", "", m[0])
            if kind == "phone" and len(form) == 10 and m[0][0] not in "+0" and form[0] != "0":
                form = "1" + form  # as it is written with its country code
            yield m.start(), m.end(), kind, form


def _check_sum(number: str) -> int:
    digits = [int(c) for c in reversed(number) if c.isdecimal()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10


def _draws(key: bytes, *what: object) -> Iterator[int]:
    n = 0
    while True:
        yield from hmac.digest(key, "\0".join(map(str, (*what, n))).encode(), hashlib.sha256)
        n += 1


def surrogate(key: bytes, kind: str, form: str, attempt: int) -> str:
    """The normal form that stands in for an entity; later attempts may be longer."""
    draw = _draws(key, kind, form, attempt)
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    if _is_name(kind):
        script = "cyrillic" if re.match("[Ѐ-ӿ]", form) else "latin"
        syllables = SYLLABLES[script]
        length = 2 + (kind == "surname") + attempt // _TRIES_PER_LENGTH
        return "".join(syllables[next(draw) % len(syllables)] for _ in range(length)) + ENDINGS[script][kind[-1] if kind != "surname" else "s"]
    if kind == "email":
        local, domain = form.split("@")
        host, dot, rest = domain.partition(".")
        extra = "x" * (attempt // _TRIES_PER_LENGTH)
        return f"{_same_shape(local + extra, draw)}@{_same_shape(host, draw) if '.' in rest else host}{dot}{rest}"
    if kind == "phone":
        code = len(form) - 10 if len(form) > 10 else 1
        return form[:code] + _same_shape(form[code:], draw)
    if kind == "key":  # the prefix tells the service
        prefix = re.match(_KEY_PREFIX, form, re.IGNORECASE).end()
        return form[:prefix] + _same_shape(form[prefix:], draw)
    if kind == "token":
        form += "0" * (attempt // _TRIES_PER_LENGTH)
        if len(form) >= 16 and re.fullmatch("[0-9a-f]+", form):
            return "".join("0123456789abcdef"[next(draw) % 16] for _ in form)
    out = _same_shape(form, draw)
    if kind == "card":
        out = next(out[:-1] + d for d in "0123456789" if _check_sum(out[:-1] + d) == 0)
    return out


def _same_shape(text: str, draw: Iterator[int]) -> str:
    """Digits for digits, letters for letters of the same script, all else as it is."""
    def one(c: str) -> str:
        if c.isdecimal():
            return str(next(draw) % 10)
        if c.isalpha():
            return chr(0x430 + next(draw) % 32) if "Ѐ" <= c <= "ӿ" else chr(97 + next(draw) % 26)
        return c
    return "".join(map(one, text))


def in_format_of(found: str, kind: str, replacement: str) -> str:
    """Write a surrogate's normal form the way the entity was written."""
    if kind in ("phone", "card", "ssn"):
        digits = iter(replacement[-len(re.sub(r"\D", "", found)):])
        return re.sub(r"\d", lambda _: next(digits), found)
    if kind in ("key", "token"):
        return "".join(r.upper() if f.isupper() else r for f, r in zip(found.ljust(len(replacement)), replacement, strict=True))
    if found.isupper() and (len(found) > 1 or not _is_name(kind)):
        return replacement.upper()
    return replacement.capitalize() if _is_name(kind) else replacement


def _distinct_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``(kind, form, surrogate)`` without two entities of a kind sharing a surrogate."""
    @F.pandas_udf("string")
    def draw(kind: pd.Series, form: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *x) for x in zip(kind, form, attempt, strict=True)], dtype=object)

    now = entities.withColumn("attempt", F.lit(0))
    real = entities.select("kind", F.col("form").alias("surrogate"), F.lit(True).alias("is_real"))
    while True:
        drawn = now.withColumn("surrogate", draw("kind", "form", "attempt")).checkpoint()
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "form")).alias("first"))
        judged = (drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
                  .withColumn("again", F.col("is_real").isNotNull() | (F.col("first.form") != F.col("form"))))
        if judged.where("again").isEmpty():
            return drawn.select("kind", "form", "surrogate")
        now = judged.select("kind", "form", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_entities(docs: DataFrame, key: bytes, text_col: str = "text",
                     count_col: str | None = None) -> DataFrame:
    """``docs`` with every entity in ``text_col`` replaced; other columns stay as they are.

    ``count_col``, if given, is added (or replaced) with the number of
    replacements. NULL and empty texts stay. Equal texts get equal results.
    Only texts that may hold an entity are read by Python or shuffled.
    """
    share_code(docs.sparkSession)
    if count_col:
        docs = docs.drop(count_col)
    maybe = may_hold_entities(text_col)
    texts = docs.where(maybe).select(F.unhex(F.md5(text_col)).alias("text_key"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(k.as_py(), kind, form) for k, t in zip(batch.column(0), batch.column(1), strict=True)
                    for _, _, kind, form in find_entities(t.as_py())}
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.string(), pa.string()))],
                ["text_key", "kind", "form"])

    found = texts.mapInArrow(find, "text_key binary, kind string, form string").distinct().checkpoint()
    chosen = _distinct_surrogates(found.select("kind", "form").distinct(), key)
    of_text = found.join(chosen, ["kind", "form"]).groupBy("text_key").agg(
        F.collect_list(F.struct("kind", "form", "surrogate")).alias("_surrogates"))

    @F.pandas_udf("text string, n int")
    def rewrite(text: pd.Series, surrogates: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_rewritten(*x) for x in zip(text, surrogates, strict=True)], columns=["text", "n"])

    # Other columns travel by position, so none of their names can clash.
    others = F.struct(F.lit(0).alias("c"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)
                                             if c != text_col]).alias("others")
    plain = docs.where(~maybe).select(others, F.col(text_col).alias("text"))
    keyed = docs.where(maybe).select(others, F.col(text_col).alias("text"), F.unhex(F.md5(text_col)).alias("text_key"))
    joined = keyed.join(of_text, "text_key", "left")
    done = joined.where("_surrogates is not null").withColumn("_new", rewrite("text", "_surrogates"))
    parts = [(done, F.col("_new.text"), F.col("_new.n")),
             (joined.where("_surrogates is null"), F.col("text"), F.lit(0)), (plain, F.col("text"), F.lit(0))]
    out = [d.select(*[text.alias(c) if c == text_col else F.col(f"others.c{i}").alias(c)
                      for i, c in enumerate(docs.columns)],
                    *([n.alias(count_col)] if count_col else [])) for d, text, n in parts]
    return out[0].unionByName(out[1]).unionByName(out[2])


def _rewritten(text: str, surrogates: list[dict]) -> tuple[str, int]:
    chosen = {(s["kind"], s["form"]): s["surrogate"] for s in surrogates}
    out, at, n = [], 0, 0
    for start, end, kind, form in find_entities(text):
        out += [text[at:start], in_format_of(text[start:end], kind, chosen[kind, form])]
        at, n = end, n + 1
    return "".join([*out, text[at:]]), n
