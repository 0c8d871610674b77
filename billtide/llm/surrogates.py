"""Replacing personal data by keyed surrogates of the same type and form.

Found: e-mail addresses, phone numbers in international and national forms,
payment-card and other long numbers, IBANs, identity numbers (US social security,
UK national insurance, Spanish DNI), IP addresses of both versions, hexadecimal
keys, access tokens of common forms, and personal names after a form of address or an
academic title, with every other mention of those names in the document. An
entity gets the same surrogate in every document, different entities get
different ones, and no surrogate is a real entity of the data: surrogates are
drawn from a keyed hash, checked against each other and against all entities
found, and drawn again where they clash. Without the key they can't be traced.

Surrogates keep the form: punctuation, upper and lower case, script, a check
digits of cards, IBANs and DNIs, and the gender that a form of address states.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from billtide.llm.common import extended, replaced, stage, without

# Forms of address that state a gender.
MALE_TITLES = ("Mr", "Mister", "Sir", "Herr", "Herrn", "Señor", "Sr", "Monsieur", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Señora", "Señorita", "Sra", "Madame", "Mme", "Госпожа")
# Titles that state none; they may follow a form of address.
TITLES = ("Dr", "Doctor", "Doktor", "Prof", "Professor", "Profesor", "Professeur", "Dra", "Profesora", "Доктор", "Профессор")

# Digits after the country code, least and most, by country code. Others have 8 to 12, and a few short numbers less.
NUMBER_LENGTHS = {
    "45|47|65|852": (8, 8),
    "27|31|33|34|40|41|48|56|61|93|94|351|380|420|421": (9, 9),
    "1|7|30|52|58|90|91|98": (10, 10),
    "44": (9, 10),
    "55|86": (10, 11),
    "49": (8, 11),
    "[0-9]{1,3}": (8, 12),
}

# Country calling codes: of one or two digits; all others have three.
SHORT_COUNTRY_CODES = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"

_EMAIL = r"(?<![\w.%+-])[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
_HEXKEY = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])"
# Access keys of common services by their fixed beginnings, and signed web tokens.
_TOKEN = (
    r"(?<![\w-])(?=[\w.-]*[0-9])(?:A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36,}|[prs]k[-_][\w-]{20,}|xox[abprs]-[0-9A-Za-z-]{10,}"
    r"|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)(?![\w-])"
)
_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IP = rf"(?<![0-9.])(?:{_BYTE}\.){{3}}{_BYTE}(?![0-9]|\.[0-9])"
_HEX = r"[0-9A-Fa-f]{1,4}"
_IPV6 = rf"(?<![\w:.])(?=[A-Fa-f:]*[0-9])(?:(?:{_HEX}:){{7}}{_HEX}|{_HEX}(?::{_HEX}){{0,5}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w:]|\.[0-9])"
_CARD = r"[0-9]{4}(?:[ -][0-9]{4}){3}(?!\w)"
# What a phone or card number must not run on into, and what a number that may be complete must not either.
_OTHER = rf"(?!{_IP}|{_IPV6}|{_HEXKEY}|{_EMAIL})"
_NEXT = rf"(?!{_CARD}|(?:19|20)[0-9]{{2}}(?![0-9]))"
_GAP = r"(?:[ .-]?\(|\)[ .-]?|[ ./-])"


def _phone_digits(least: int, most: int) -> str:
    """A pattern for so many digits with punctuation, up to where another entity or a year starts."""
    return rf"(?:(?:{_GAP}{_OTHER})?[0-9]){{{least}}}(?:(?:{_GAP}{_OTHER}{_NEXT})?[0-9]){{0,{most - least}}}(?![0-9])"


_PLANNED = "|".join(rf"(?:{codes})(?: ?\(0\))?{_phone_digits(*lengths)}" for codes, lengths in NUMBER_LENGTHS.items())
_SHORT = rf"[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)|[0-9]{{1,4}})(?:(?:[ .-]{_OTHER})?[0-9]{{2,4}}){{2,4}}(?![0-9])"
# Forms without a country code: North American, and those with a trunk zero; dates are none.
NORTH_AMERICAN = r"(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w|[.-][0-9])"
_DATE = r"[0-9]{2}[./-][0-9]{2}[./-](?:[0-9]{4}|[0-9]{2}(?![./-]?[0-9]))"
_TRUNK = rf"(?!{_DATE}|{_CARD})(?:0[1-9](?:[ .-][0-9]{{2}}){{4}}(?![0-9])|\(?0(?=[1-9]){_phone_digits(8, 11)})"
_NATIONAL = rf"(?<![\w.,+/-])(?:00(?=[1-9])(?![0-9]{{11}})(?:{_PLANNED})|{NORTH_AMERICAN}|{_TRUNK})"

# Length of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())
_SOCIAL_SECURITY = r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?!-[0-9])"
_INSURANCE = r"[A-CEGHJ-PR-TW-Z]{2} ?[0-9]{2} ?[0-9]{2} ?[0-9]{2} ?[A-D]"
_DNI = r"[0-9]{8}-?[A-HJ-NP-TV-Z]"
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

_UPPER = r"[^\W\d_a-zа-яßàâäæçèéêëîïñóôöœùúûü]"
_NAME = rf"(?!(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + TITLES)})\b)(?:{_UPPER}['’])?{_UPPER}[^\W\d_]+"
_TITLED = rf"(?:(?:{'|'.join(TITLES)})\b\.?(?: (?:med|rer|nat|phil|jur|habil|h|c|Ing)\.)* )"
_FULL_NAME = rf"(?:{_UPPER}\.? )*{_NAME}(?:-{_NAME})*(?:(?: {_UPPER}\.)* {_NAME}(?:-{_NAME})*)?"
PATTERNS = {
    "email": _EMAIL,
    "hexkey": _HEXKEY,
    "token": _TOKEN,
    "ip": _IP,
    "ipv6": _IPV6,
    "phone": rf"(?<![\w+])\+(?:{_PLANNED}|{_SHORT})|{_NATIONAL}",
    "iban": rf"(?<!\w)(?:{_IBAN})(?!\w)",
    "id": rf"(?<![\w.-])(?:{_SOCIAL_SECURITY}|{_INSURANCE}|{_DNI})(?!\w)",
    "number": rf"(?<![\w.])(?:{_CARD}(?![ -][0-9]{{1,3}}(?![\w-]|\.[0-9]))|[0-9](?:(?:[ -]{_OTHER})?[0-9]){{12,18}}(?!\w))",
    "male": rf"\b(?:{'|'.join(MALE_TITLES)})\.? {_TITLED}*+{_FULL_NAME}",
    "female": rf"\b(?:{'|'.join(FEMALE_TITLES)})\.? {_TITLED}*+{_FULL_NAME}",
    "given": rf"\b{_TITLED}++{_FULL_NAME}",
}
FINDER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
NAMED = re.compile(rf"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? {_TITLED}*+|{_TITLED}++")
NAME = re.compile(rf"(?<!\w){_NAME}(?!\w)")


def may_hold_entities(text: Column) -> Column:
    """True for every text with an entity: all hold a digit, an at sign or a form of address."""
    titles = [text.contains(title) for title in MALE_TITLES + FEMALE_TITLES + TITLES]
    return F.coalesce(reduce(or_, titles, text.rlike("[0-9@]")), F.lit(False))


# Syllables that surrogate names are built from, and endings by gender.
SYLLABLES = {
    "latin": ("ba", "be", "do", "fe", "ga", "ki", "la", "le", "lo", "ma", "me", "mi", "na", "ne", "no", "pa", "ra", "re", "ri", "ro", "sa", "se", "ta", "te", "ti", "to", "va", "ve", "vi", "zo"),
    "greek": ("βα", "βε", "γα", "γο", "δη", "δο", "ζα", "θε", "κα", "κο", "λα", "λε", "λι", "μα", "με", "μι", "να", "νε", "νι", "πα", "πε", "ρα", "ρι", "σα", "σε", "τα", "τε", "τι", "φα", "φι"),
    "arabic": ("با", "بو", "تا", "جا", "جو", "حا", "دا", "دو", "را", "رو", "زا", "سا", "سو", "شا", "صا", "طا", "عا", "فا", "في", "قا", "كا", "كو", "لا", "لي", "ما", "مي", "نا", "نو", "ها", "وا"),
    "han": ("安", "白", "成", "德", "方", "高", "光", "国", "海", "和", "华", "江", "金", "君", "兰", "林", "龙", "明", "南", "宁", "平", "青", "山", "石", "天", "文", "小", "新", "云", "志"),
    "cyrillic": ("ба", "бе", "до", "фе", "га", "ки", "ла", "ле", "ло", "ма", "ме", "ми", "на", "не", "но", "па", "ра", "ре", "ри", "ро", "са", "се", "та", "те", "ти", "то", "ва", "ве", "ви", "зо"),
}
ENDINGS = {
    "latin": {"male": ("n", "r", "s", "l"), "female": ("na", "la", "ra", "sa"), "given": ("m", "k"), "family": ("ck", "ndt", "rt", "lm")},
    "greek": {"male": ("νος", "ρος", "λης"), "female": ("να", "ρα", "λη"), "given": ("ξ", "ψ"), "family": ("ίδης", "άκης", "όπουλος")},
    "arabic": {"male": ("د", "ر", "م"), "female": ("ة", "اء"), "given": ("ن", "ل"), "family": ("ري", "دي", "ني")},
    "han": {"male": ("伟", "强", "军"), "female": ("娜", "芳", "丽"), "given": ("子", "一"), "family": ("氏", "家")},
    "cyrillic": {"male": ("н", "р", "с", "л"), "female": ("на", "ла", "ра", "са"), "given": ("м", "к"), "family": ("нко", "рих", "лук", "чук")},
}


# Letters that tell a script, in lower case; other names count as Latin.
SCRIPTS = {"cyrillic": "[а-яё]", "greek": "[ά-ώ]", "arabic": "[\u0621-\u064a]", "han": "[\u4e00-\u9fff]"}

NAME_KINDS = ("male", "female", "given", "family")


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each entity in a text, in order.

    Names are split into given and family names. Once a name is found after a
    title, its other mentions in the text count too, as the same kind of name.
    """
    found, kinds, free, at = [], {}, [], 0
    for match in FINDER.finditer(text or ""):
        kind = match.lastgroup
        if kind not in NAME_KINDS:
            found.append((match.start(), match.end(), kind, match.group()))
            free.append((at, match.start()))
            at = match.end()
            continue
        names = list(NAME.finditer(text, NAMED.match(text, match.start()).end(), match.end()))
        family = text.rfind(" ", 0, names[-1].start())  # a double name has a hyphen
        for name in names:
            known = kinds.get(name.group().lower())
            if known is None or (known == "given" and kind != "given" and name.start() < family):
                kinds[name.group().lower()] = kind if name.start() < family else "family"
    if not kinds:
        return found
    for start, end in [*free, (at, len(text))]:
        for name in NAME.finditer(text, start, end):
            if name.group().lower() in kinds:
                found.append((*name.span(), kinds[name.group().lower()], name.group()))
    return sorted(found)


def identity(kind: str, value: str) -> str:
    """What makes two mentions the same entity: case and punctuation of numbers and addresses don't count."""
    if kind in ("phone", "number"):
        digits = re.sub(r"\(0\)|\D", "", value)  # a trunk zero in brackets is not dialled
        if kind == "phone" and re.fullmatch(NORTH_AMERICAN, value):
            return "1" + digits[-10:]
        return digits[2:] if kind == "phone" and value.startswith("00") else digits
    if kind in ("iban", "id"):
        return re.sub("[ -]", "", value)
    if kind == "ipv6":
        head, _, tail = ([part for part in side.split(":") if part] for side in value.lower().partition("::"))
        return ":".join(part.lstrip("0") or "0" for part in [*head, *["0"] * (8 - len(head) - len(tail)), *tail])
    return value if kind in ("ip", "token") else value.lower()


def _luhn(digits: list[int]) -> int:
    doubled = [d if (len(digits) - i) % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)]
    return sum(doubled) % 10


def draw(key: bytes, kind: str, same: str, attempt: int) -> str:
    """The surrogate of an entity, in the form of its identity."""
    seed = blake2b(f"{kind}\n{same}\n{attempt}".encode("utf-8", "surrogatepass"), key=key, digest_size=64).digest()
    number = int.from_bytes(seed, "little")

    def pick(options):
        nonlocal number
        number, at = divmod(number, len(options))
        return options[at]

    if kind == "ip":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    if kind == "ipv6":  # groups of zeros stay, so that short and long forms agree
        return ":".join("0" if part == "0" else f"{pick(range(0x1000, 0x10000)):x}" for part in same.split(":"))
    if kind == "iban":
        account = "".join(pick("0123456789") if c.isdigit() else pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ") for c in same[4:])
        return f"{same[:2]}{98 - int(''.join(str(int(c, 36)) for c in f'{account}{same[:2]}00')) % 97:02}{account}"
    if kind == "id":
        if same.isdigit():
            return f"{pick(range(1, 666)):03}{pick(range(1, 100)):02}{pick(range(1, 10_000)):04}"
        if same[0].isdigit():
            return f"{(person := pick(range(10**7, 10**8)))}{DNI_LETTERS[person % 23]}"
        return f"{pick('ABCEGHJKLMNPRSTWXYZ')}{pick('ABCEGHJKLMNPRSTWXYZ')}{pick(range(10**6)):06}{pick('ABCD')}"
    if kind == "hexkey":
        stream, block = "", seed
        while len(stream) < len(same):
            stream, block = stream + block.hex(), blake2b(block, key=key).digest()
        return stream[: len(same)]
    if kind == "token":  # fixed beginnings and punctuation stay, other characters stay of their kind
        signs = random.Random(seed)
        kinds = ("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        redrawn = lambda part: part[0] if part.lastindex == 1 else signs.choice(kinds[part.lastindex - 2])
        return re.sub(r"(^A[KS]IA|^[a-z]+[-_]|(?:^|\.)eyJ)|([0-9])|([A-Z])|([a-z])", redrawn, same)
    if kind == "phone":  # the country code stays, or the zero of a national number
        stays = re.match(rf"0|{SHORT_COUNTRY_CODES}|...", same).end()
        return same[:stays] + "".join(pick("123456789") if at == 0 else pick("0123456789") for at in range(len(same) - stays))
    if kind == "number":
        digits = [pick(range(1, 10)), *(pick(range(10)) for _ in same[1:])]
        if not _luhn([int(d) for d in same]):
            digits[-1] = (digits[-1] - _luhn(digits)) % 10
        return "".join(map(str, digits))
    if kind == "email":
        return "".join(pick(SYLLABLES["latin"]) for _ in range(4)) + f".{pick(range(10_000))}@mail{pick(range(100))}.example.net"
    script = next((name for name, letters in SCRIPTS.items() if re.search(letters, same)), "latin")
    return "".join(pick(SYLLABLES[script]) for _ in range(2 + attempt)) + pick(ENDINGS[script][kind])


def in_form_of(surrogate: str, value: str, kind: str) -> str:
    """Write a surrogate with the punctuation and case of the mention it replaces."""
    if kind in ("phone", "number"):
        own = re.sub(r"\(0\)|\D", "", value)  # may lack the country code, or have zeros before it
        digits = iter(own[: max(0, len(own) - len(surrogate))] + surrogate[-len(own) :])
        return re.sub(r"\(0\)|\d", lambda part: part[0] if len(part[0]) > 1 else next(digits), value)
    if kind in ("iban", "id"):
        signs = iter(surrogate)
        return re.sub("[0-9A-Z]", lambda _: next(signs), value)
    if kind == "ipv6":
        groups, tail = surrogate.split(":"), re.findall("[^:]+", value.partition("::")[2])
        head = len(re.findall("[^:]+", value)) - len(tail)
        parts = iter(groups[:head] + groups[len(groups) - len(tail) :])
        written = re.sub("[^:]+", lambda part: next(parts).zfill(len(part[0])), value)
        return written.upper() if value.isupper() else written
    if value.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if value[:1].isupper() and kind in NAME_KINDS else surrogate


def surrogate_table(found: DataFrame, key: bytes) -> DataFrame:
    """One surrogate per distinct entity (kind, same), checked for clashes: adds ``surrogate``.

    Where two entities draw the same surrogate, the one that drew earlier keeps
    it; one that drew a real entity draws again. Names of all kinds count together:
    no first name becomes a family name of the data. Rounds end without clashes.
    """

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[c.to_pylist() for c in batch.columns], strict=True)
            yield pa.record_batch([*batch.columns, pa.array([draw(key, *row) for row in rows], pa.string())], names=["kind", "same", "attempt", "surrogate"])

    schema = "kind string, same string, attempt int, surrogate string"
    state = stage(found.select("kind", "same").distinct().withColumn("attempt", F.lit(0)).mapInArrow(drawn, schema), "surrogates")
    group = F.when(F.col("kind").isin(*NAME_KINDS), "name").otherwise(F.col("kind"))
    turn = F.row_number().over(Window.partitionBy(group, "surrogate").orderBy("attempt", "same", "kind"))
    while True:
        real = state.select(group.alias("real_group"), F.col("same").alias("real")).distinct()
        checked = state.withColumn("turn", turn).join(real, (group == F.col("real_group")) & (F.col("surrogate") == F.col("real")), "left")
        clash = (F.col("turn") > 1) | F.col("real").isNotNull()
        checked = stage(checked.select("kind", "same", "attempt", "surrogate", clash.alias("clash")), "surrogate-clashes")
        if not checked.where("clash").limit(1).count():
            return state.drop("attempt")
        again = checked.where("clash").select("kind", "same", (F.col("attempt") + 1).alias("attempt")).mapInArrow(drawn, schema)
        state = stage(checked.where("not clash").drop("clash").unionByName(again), "surrogates")


def with_known_gender(table: DataFrame) -> DataFrame:
    """Give a name found without a gender the surrogate that it has where the gender is stated."""
    stated = table.where(F.col("kind").isin("male", "female")).groupBy("same").agg(F.min_by("surrogate", "kind").alias("stated"))
    given = table.where("kind = 'given'").join(stated, "same", "left").select("kind", "same", F.coalesce("stated", "surrogate").alias("surrogate"))
    return table.where("kind != 'given'").select("kind", "same", "surrogate").unionByName(given)


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with their personal data replaced; adds n_replaced (mentions).

    Keeps all columns of ``docs`` but an older n_replaced. Only texts that show a
    sign of an entity are searched and joined; the rest pass as they are. Null
    texts stay null. Rows that share an id, or have none, are all replaced.
    """
    kept = without(docs, ["n_replaced", "__doc", "__entities"])
    signed = may_hold_entities(F.col(text_col))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {
                (doc, kind, identity(kind, value))
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for _, _, kind, value in entities(text)
            }
            docs_, kinds, same = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([pa.array(docs_, pa.int64()), pa.array(kinds, pa.string()), pa.array(same, pa.string())], names=["doc", "kind", "same"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, known in zip(batch.column(text_col).to_pylist(), batch.column("__entities").to_pylist(), strict=True):
                names = {(row["kind"], row["same"]): row["surrogate"] for row in known or ()}
                parts, at, found = [], 0, entities(text) if names else []
                for start, end, kind, value in found:
                    parts += [text[at:start], in_form_of(names[kind, identity(kind, value)], value, kind)]
                    at = end
                texts.append("".join(parts) + text[at:] if found else text)
                counts.append(len(found))
            yield replaced(batch, {text_col: pa.array(texts, pa.string()), "n_replaced": pa.array(counts, pa.int64())}, drop=["__entities"])

    searched = docs.where(signed).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    found = stage(searched.mapInArrow(find, "doc long, kind string, same string"), "personal-data")
    named = found.join(with_known_gender(surrogate_table(found, key)), ["kind", "same"])
    by_doc = named.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set(F.struct("kind", "same", "surrogate")).alias("__entities"))
    joined = kept.where(signed).join(by_doc, F.col(id_col).eqNullSafe(F.col("__doc")), "left").drop("__doc")
    changed = joined.mapInArrow(write, extended(kept.schema, [StructField("n_replaced", LongType())]))
    return changed.unionByName(kept.where(~signed).withColumn("n_replaced", F.lit(0).cast("long")))
