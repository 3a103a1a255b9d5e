"""Synthetic labelled examples for bootstrapping a PII detector without annotated data.

Values are inserted into passages from the user's corpus, so the model learns to treat the corpus's
own vocabulary as non-PII context. All values are randomly generated; none is real personal data.
"""

import random
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column
from tabloom.llm.pii.features import PLACEHOLDERS
from tabloom.plans.materialize import create_small_df

EXAMPLES_SCHEMA = "text string, spans array<struct<start:int,end:int>>"
# Template wildcards: each is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_PASSAGE_CHARS = 120
# Words that typically precede each kind of PII, or a non-PII code, in four languages.
_CUE_WORDS = {
    "email": "email,mail me at,write to,contact,courriel,correo",
    "ip": "ip,ip address,host,client,login from,connected from",
    "card": "card,card number,visa,mastercard,amex,debit card,kreditkarte,carte,tarjeta",
    "phone": (
        "phone,tel,call,call us on,reach me,ring,dial,text me,my number,mobile,cell,fax,contact,"
        "whatsapp,hotline,telefon,handy,erreichbar unter,téléphone,mon numéro,mon numero,appelez,"
        "teléfono,móvil,llámame"
    ),
    "national_id": "ssn,social security number,taxpayer id,passport,steuernummer,dni",
    "iban": "iban,account,bank account,transfer to,konto,compte,cuenta",
    "secret": (
        "password,my password,passwd,pwd,passphrase,secret,token,api key,bearer,auth,passwort,"
        "mot de passe,contraseña"
    ),
    "code": (
        "order,order number,invoice,ticket,tracking,serial,part,sku,isbn,ean,version,build,commit,"
        "checksum,sha,model,total,population,timestamp,ref,lot,bestellung,rechnung,commande,"
        "facture,pedido,factura"
    ),
}
_CUE_SEPARATORS = (
    " ",
    " ",
    " ",
    ": ",
    ": ",
    "=",
    ' = "',
    " is ",
    " at ",
    " on ",
    " ist ",
    " est le ",
    " es ",
)
_ENDINGS = (" ", ". ", '" ', "\n")
_UNITS = "units bytes km ms people items dollars euros views einwohner habitants personas".split()


def _append_luhn_digit(value: str, error: int = 0) -> str:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    total = sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    return f"{value}{(error - total) % 10}"


def _append_invalid_luhn_digit(value: str) -> str:
    return _append_luhn_digit(value, error=3)


def _set_iban_check_digits(value: str) -> str:
    rearranged = value[4:].replace(" ", "") + value[:2] + "00"
    check_digits = 98 - int("".join(str(int(char, 36)) for char in rearranged)) % 97
    return f"{value[:2]}{check_digits:02}{value[4:]}"


@dataclass(frozen=True)
class _TemplateFamily:
    """Value templates (`shapes`) and the contexts in which they are labelled as PII or non-PII.

    A context is "cued" (after a cue word for `kind`), "bare" (no cue word), "code" (after a word
    such as "order") or "amount" (before a unit).
    """

    kind: str
    shapes: tuple[str, ...]
    personal: str = ""
    impersonal: str = ""
    finish: Callable[[str], str] = str


_CARD_TEMPLATES = (
    "4##############",
    "5###-####-####-###",
    "4### #### #### ###",
    "37## ###### ####",
)
_IBAN_TEMPLATES = (
    "DE## #### #### #### #### ##",
    "FR#########################",
    "GB##^^^^##############",
)
_TEMPLATE_FAMILIES = (
    _TemplateFamily(
        "email", ("????? [at] ?????? [dot] org", "???.????(at)?????.com"), "cued bare"
    ),
    _TemplateFamily(
        "ip", ("2###:~~~:~~~~:~~~~:~~:~~~~:~~~:~~~~", "2###:~~~::~~~~:~~"), "cued bare"
    ),
    _TemplateFamily(
        "ip", ("1#:3#:4#", "#:0#:1#", "#:#:#", "1#:##:##:###"), "", "cued bare code"
    ),
    _TemplateFamily(
        "card",
        (*_CARD_TEMPLATES, "5###.####.####.###"),
        "cued bare",
        "",
        _append_luhn_digit,
    ),
    _TemplateFamily(
        "card", _CARD_TEMPLATES, "", "bare code amount", _append_invalid_luhn_digit
    ),
    _TemplateFamily(
        "card",
        ("978##########", "1############", "19## 19## 20## 20##"),
        "",
        "bare code",
    ),
    _TemplateFamily(
        "card", ("#" * 13, "#" * 18), "", "bare code amount", _append_invalid_luhn_digit
    ),
    _TemplateFamily(
        "phone",
        ("+1 (%##) %##-####", "(%##) %##-####", "+4# %# #### ####"),
        "cued bare",
    ),
    _TemplateFamily(
        "phone", ("%##-%##-####", "%##.%##.####", "%## %## ####"), "cued bare", "code"
    ),
    _TemplateFamily(
        "phone",
        ("0% ## ## ## ##", "0%.##.##.##.##", "0%#/#######"),
        "cued bare",
        "code",
    ),
    _TemplateFamily(
        "phone",
        ("0%### ######", "0### #######", "%## ### ###"),
        "cued",
        "bare code amount",
    ),
    _TemplateFamily("phone", ("%#########", "0##########", "%## ## ## ##"), "cued"),
    _TemplateFamily(
        "phone", ("%# %# %# %#", "%# %# %# %# %#", "20##0#1#"), "", "bare code amount"
    ),
    _TemplateFamily(
        "phone",
        ("%#########", "0##########", "0## #### ####"),
        "cued",
        "bare code amount",
    ),
    _TemplateFamily(
        "phone",
        ("#### #### ####", "############", "#.##########"),
        "",
        "bare code amount",
    ),
    _TemplateFamily("national_id", ("%##-##-####",), "cued bare", "code"),
    _TemplateFamily(
        "national_id", ("#########", "### ## ####"), "cued", "bare code amount"
    ),
    _TemplateFamily("iban", _IBAN_TEMPLATES, "cued bare", "", _set_iban_check_digits),
    _TemplateFamily("iban", ("XK##^^^^^^^^^^^^", "RT##########"), "", "bare code"),
    _TemplateFamily(
        "secret", ("??-" + "*" * 32, "???_" + "*" * 36, "AKEY" + "^" * 16), "cued bare"
    ),
    _TemplateFamily("secret", ("??-" + "~" * 32, "???_" + "~" * 36), "cued bare"),
    _TemplateFamily(
        "secret",
        ("~" * 16, "~" * 20, "~" * 32, "~" * 40, "~" * 64),
        "cued",
        "bare code",
    ),
    _TemplateFamily(
        "secret", ("*" * 10, "*" * 24, "*" * 40, "??????##!"), "cued", "code"
    ),
    _TemplateFamily(
        "secret",
        ("??????#??????", "???????##", "^?????####", "??#???#?"),
        "cued",
        "bare",
    ),
    _TemplateFamily(
        "secret", ("??????#??????", "?????###", "^??#??#???!"), "cued", "bare code"
    ),
    _TemplateFamily(
        "secret", tuple(f"{word}_?????" for word in PLACEHOLDERS), "", "cued code"
    ),
    _TemplateFamily(
        "secret",
        ("????-??????-20##-??????", "//???/?????/###/????????"),
        "",
        "bare code",
    ),
    _TemplateFamily(
        "secret", ("?????????", "????_??????", "????????????????????#"), "", "bare code"
    ),
)


def planted_examples(
    docs: DataFrame, count: int = 9000, seed: int = 0, text_column: str = "text"
) -> DataFrame:
    """Generate passages that each contain one synthetic value, labelled with their PII `spans`.

    Passages come from at most `count` texts, sampled by hash; if there are none, random words are
    used instead. Words containing a digit or `@` are removed, since they may be unlabelled PII.
    """
    text = as_column(text_column)
    text_hash = F.xxhash64(text, F.lit(seed))
    start = (
        F.pmod(text_hash, F.greatest(F.length(text) - _PASSAGE_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    sampled_df = docs.filter(
        text.isNotNull() & (F.pmod(text_hash, F.lit(docs.count() or 1)) < count)
    )
    passages_df = sampled_df.select(
        F.substring(text, start, _PASSAGE_CHARS).alias("passage")
    ).distinct()
    passage_rows = passages_df.orderBy(F.xxhash64("passage")).take(count)
    passages = [re.sub(r"\S*[0-9@]\S*", "", passage) for (passage,) in passage_rows]
    rng = random.Random(seed)
    rows = [
        _generate_example(rng, rng.choice(passages or [""]).split()[1:-1])
        for _ in range(count)
    ]
    return create_small_df(docs.sparkSession, rows, EXAMPLES_SCHEMA)


def _generate_example(
    rng: random.Random, words: list[str]
) -> tuple[str, list[dict[str, int]]]:
    # Sometimes restrict the digits: real numbers often repeat a few, unlike uniformly random ones.
    alphabets = _ALPHABETS | {
        "#": rng.sample(string.digits, rng.choice([1, 3, *[10] * 8]))
    }

    def fill_template(template: str) -> str:
        return "".join(rng.choice(alphabets.get(char, char)) for char in template)

    words = words or [fill_template("?" * rng.randint(2, 8)) for _ in range(6)]
    family = rng.choice(_TEMPLATE_FAMILIES)
    position = rng.choice([0, *[rng.randint(0, len(words))] * 3])
    context = rng.choice(f"{family.personal} {family.impersonal}".split())
    value = family.finish(fill_template(rng.choice(family.shapes)))
    prefix = " ".join([*words[:position], ""])
    if cues := _CUE_WORDS.get(family.kind if context == "cued" else context):
        prefix += rng.choice(cues.split(",")) + rng.choice(_CUE_SEPARATORS)
    elif prefix and rng.random() < 0.5:
        prefix = prefix[:-1] + rng.choice(_CUE_SEPARATORS)
    suffix = f" {rng.choice(_UNITS)} " if context == "amount" else rng.choice(_ENDINGS)
    span = {"start": len(prefix), "end": len(prefix) + len(value)}
    text = prefix + value + suffix + " ".join(words[position:])
    return text, [span] if context in family.personal else []
