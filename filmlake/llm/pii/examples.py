"""Synthetic labelled sentences for training when no annotated data is available.

Each sentence contains one value, either PII or a hard negative, optionally preceded by a cue word.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.pii.patterns import CUES, UNITS, luhn_check_sql

# Each placeholder in a template is replaced with one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "!": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Placeholders for a valid and an invalid Luhn check digit.
_RIGHT_CHECK, _WRONG_CHECK = "$", "?"


class _TemplateFamily(NamedTuple):
    personal: bool
    cue: str
    needs_cue: bool
    shapes: tuple[str, ...]


_TEMPLATE_FAMILIES = (
    _TemplateFamily(
        True,
        "mail",
        False,
        (
            "~~~~.~~~~~@~~~~~.com",
            "~é~~.##@~~~~#.~~~~~.org",
            "~~ü~~@~~~.de",
            "^^^.##@^^^.COM",
        ),
    ),
    _TemplateFamily(
        True,
        "mail",
        False,
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~~(at)~~~~~.net",
            "~~.~~~ (at) ~~~~ (dot) org",
        ),
    ),
    _TemplateFamily(
        True,
        "network",
        False,
        (
            "2001:%%%:%%%%::%%%%",
            "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "fe80::%%%:%%",
        ),
    ),
    _TemplateFamily(True, "payment", False, ("#" * 15 + "$", "3" + "#" * 13 + "$")),
    _TemplateFamily(
        True,
        "payment",
        False,
        ("#### #### #### ####", "####-####-####-####", "3### ###### #####"),
    ),
    _TemplateFamily(
        True,
        "payment",
        False,
        ("DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14, "ES" + "#" * 22),
    ),
    _TemplateFamily(True, "payment", True, ("#" * 12, "#" * 13, "#" * 16, "#" * 18)),
    _TemplateFamily(
        True,
        "call",
        False,
        ("(###) ###-####", "###-###-####", "###.###.####", "+# (###) ###-####"),
    ),
    _TemplateFamily(
        True,
        "call",
        False,
        ("+## ### #######", "0## #### ####", "0###/#######", "(0##) ### ####"),
    ),
    _TemplateFamily(True, "call", True, ("#" * 10, "### ### ###", "### ### ####")),
    _TemplateFamily(True, "identity", False, ("###-##-####",)),
    _TemplateFamily(True, "identity", True, ("#" * 9, "### ## ####")),
    _TemplateFamily(
        True,
        "secret",
        False,
        ("AKIA" + "!" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32, "AIza" + "*" * 35),
    ),
    _TemplateFamily(
        True,
        "secret",
        True,
        (
            "%" * 40,
            "%" * 32,
            "%" * 18,
            "&" * 40,
            "&" * 20,
            "*" * 12,
            "*" * 24,
            "^~~~~~####",
        ),
    ),
    _TemplateFamily(
        False,
        "software",
        False,
        ("%" * 40, "%" * 32, "%" * 12, "&" * 32, "%%%%%%%%-%%%%-%%%%-%%%%-" + "%" * 12),
    ),
    _TemplateFamily(
        False,
        "software",
        False,
        (
            "~~~~@2x.png",
            "~~~~~@#.##.#",
            "~~~~~~_~~~~_v#",
            "^~~~~^~~~~##",
            "~~~~~~-20##",
        ),
    ),
    _TemplateFamily(
        False,
        "software",
        False,
        ("20##0#1#1#3#4#", "1" + "#" * 9, "1" + "#" * 12, "1#:3#:4#", "20##-0#-1#T1#"),
    ),
    _TemplateFamily(
        False,
        "catalog",
        False,
        ("978" + "#" * 10, "#" * 8, "#" * 9, "#" * 12, "^^-####-#####", "^^##^^^^####"),
    ),
    _TemplateFamily(
        False, "catalog", False, ("#" * 15 + "?", "#" * 14 + "?", "#" * 17 + "?")
    ),
    _TemplateFamily(
        False,
        "catalog",
        True,
        ("#" * 16, "###-###-####", "###-##-####", "#" * 10, "#" * 18),
    ),
    _TemplateFamily(
        False,
        "amount",
        False,
        ("## ### ###", "### ### ###", "###.###.###", "#." + "#" * 15, "#." + "#" * 9),
    ),
    _TemplateFamily(
        False,
        "amount",
        False,
        ("19## 19## 20##", "19## 19## 20## 20##", "#####.####", "#." + "#" * 16),
    ),
)
_PREFIXES = ("", "~~~ ~~~~~ ", "~~~~.\n")
_CONNECTORS = (" ", ": ", " is ", " number ", "=", ' = "', ":\n")
_SUFFIXES = (" ", ". ", ", ", "\n", "! ", '" ')


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``(text, spans)``, where ``spans`` lists the ``(start, end)`` of each PII value."""

    def random_int(salt: str, upper_bound: Column | int, *extra_cols: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{salt} {seed}"), "id", *extra_cols), F.lit(upper_bound)
        ).cast("int")

    def random_choice(salt: str, options: Column | tuple[str, ...]) -> Column:
        options = F.lit(list(options)) if isinstance(options, tuple) else options
        return options[random_int(salt, F.size(options))]

    def render_template(salt: str, template: Column) -> Column:
        alphabets = F.create_map(
            *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
        )

        def render_char(char: Column, index: Column) -> Column:
            alphabet = F.coalesce(F.try_element_at(alphabets, char), char)
            return F.substr(
                alphabet,
                random_int(salt, F.greatest(F.length(alphabet), F.lit(1)), index) + 1,
                F.lit(1),
            )

        return F.array_join(F.transform(F.split(template, ""), render_char), "")

    family = F.col("family")
    cue = random_choice("cue", family["cues"])
    has_cue = family["needs_cue"] | (random_int("announced", 2) == 0)
    cue_phrase = F.concat(
        F.when(random_int("shouted", 5) == 0, F.upper(cue)).otherwise(cue),
        random_choice("link", _CONNECTORS),
    )
    unit = F.when(
        ~family["personal"] & (random_int("measured", 6) == 0),
        F.concat(F.lit(" "), random_choice("unit", UNITS)),
    )
    text_parts = {
        "before": F.concat_ws(
            "",
            render_template("lead", random_choice("lead", _PREFIXES)),
            F.when(has_cue, cue_phrase),
        ),
        "value": render_template("value", random_choice("shape", family["shapes"])),
        "after": F.concat_ws(
            "",
            unit,
            random_choice("ending", _SUFFIXES),
            render_template("tail", F.lit("~~~~ ~~~")),
        ),
    }
    span = (
        "named_struct('start', length(before), 'end', length(before) + length(value))"
    )
    return (
        spark.range(count)
        .withColumn(
            "family",
            random_choice(
                "family", F.array(*map(_family_to_struct, _TEMPLATE_FAMILIES))
            ),
        )
        .withColumns(text_parts)
        .withColumn("value", _with_check_digit("value"))
        .selectExpr(
            "concat(before, value, after) AS text",
            f"if(family.personal, array({span}), array()) AS spans",
        )
    )


def _with_check_digit(column: str) -> Column:
    placeholder_pattern = f"'[{_RIGHT_CHECK}{_WRONG_CHECK}]'"
    completions = f"transform(sequence(0, 9), last -> regexp_replace({column}, {placeholder_pattern}, string(last)))"
    matching = f"filter({completions}, number -> ({luhn_check_sql('number')}) = contains({column}, '{_RIGHT_CHECK}'))"
    return F.expr(f"if({column} RLIKE {placeholder_pattern}, {matching}[0], {column})")


def _family_to_struct(family: _TemplateFamily) -> Column:
    cues, templates = (
        ", ".join(f"'{item}'" for item in items)
        for items in (CUES[family.cue], family.shapes)
    )
    return F.expr(
        f"struct({family.personal} AS personal, {family.needs_cue} AS needs_cue, "
        f"array({cues}) AS cues, array({templates}) AS shapes)"
    )
