"""SQL expressions that match base spans, generate candidates and extract their features.

All run in roughly linear time in the text length. The patterns never retry a match inside a character run
that has already failed, and repeated groups use possessive quantifiers because the JVM would otherwise
recurse once per repetition.
"""

from __future__ import annotations

import re

_CONTEXT_CHARS = 32

BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT = r"(?:@| ?[\[(](?i:at)[\])] ?)"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"
_DIALLING_CODES = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)"
CANDIDATE_PATTERNS = {
    "mailbox": rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT}[\p{{L}}0-9-]++(?:{_DOT}[\p{{L}}0-9-]++)++",
    "ipv6": r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
    "account": r"(?<![0-9])(?:[0-9]{12,19}+|[0-9]{4}([ -])[0-9]{4,6}+\1[0-9]{4,5}+(?:\1[0-9]{4})?)(?![0-9])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?(?!\w)",
    "telephone": rf"(?<![0-9]){_DIALLING_CODES}[0-9]{{3,4}}[ .-]?[0-9]{{3,4}}(?![0-9])",
    "national_id": r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
    "secret": r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[\w+-]{10,}+",
}

KINDS = (*BASE_PATTERNS, *CANDIDATE_PATTERNS)

# Text with none of these characters cannot contain a span, so it is skipped.
PREFILTER_PATTERN = r"[0-9@:(\[]"

# Context keywords that indicate the type of the following value, in English, German, French and Spanish.
CUES = {
    "mail": ("mail", "email", "write to", "contact", "correo", "courriel"),
    "call": (
        "call",
        "phone",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
    ),
    "payment": (
        "card",
        "account",
        "iban",
        "visa",
        "karte",
        "konto",
        "carte",
        "compte",
        "tarjeta",
        "cuenta",
    ),
    "identity": (
        "ssn",
        "social security",
        "passport",
        "tax id",
        "ausweis",
        "passeport",
        "pasaporte",
    ),
    "secret": (
        "password",
        "passwd",
        "token",
        "secret",
        "key",
        "bearer",
        "passwort",
        "mot de passe",
        "contraseña",
    ),
    "network": ("ip", "host", "client", "address", "adresse", "dirección"),
    "catalog": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "ticket",
        "rechnung",
        "facture",
        "pedido",
    ),
    "software": (
        "commit",
        "checksum",
        "digest",
        "build",
        "version",
        "model",
        "file",
        "timestamp",
    ),
    "amount": ("total", "about", "price", "population", "summe", "environ"),
}
UNITS = ("km", "kg", "bytes", "people", "times", "eur", "usd", "euros", "dollars")


def sql_let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combine_fn: str) -> str:
    """Return SQL for an inclusive prefix scan of an array with the SQL function named ``combine_fn``.

    Uses recursive doubling to stay efficient on long arrays.
    """
    strides = "transform(sequence(0, int(log2(size(items) + 1))), power -> shiftleft(1, power))"
    scan_step = f"transform(so_far, (item, i) -> if(i < back, item, {combine_fn}(item, so_far[i - back])))"
    return sql_let(
        "items", values, f"aggregate({strides}, items, (so_far, back) -> {scan_step})"
    )


def base_spans_sql(text: str) -> str:
    """Return SQL for an array of ``(kind, start, end, value, before, after)`` base matches that pass validation."""
    digits = "regexp_replace(found.value, '[^0-9]', '')"
    checks = {
        "email": "true",
        "ip": "forall(split(found.value, '[.]'), part -> double(part) <= 255)",
        "card": f"if(length({digits}) BETWEEN 14 AND 19, {luhn_check_sql('found.value')}, false)",
        "phone": f"length({digits}) BETWEEN 10 AND 15",
    }
    valid_matches = (
        f"filter({_regex_matches_sql(text, kind, BASE_PATTERNS[kind])}, found -> {checks[kind]})"
        for kind in checks
    )
    return f"concat({', '.join(valid_matches)})"


def candidate_spans_sql(text: str) -> str:
    """Return SQL for all candidate pattern matches, which may overlap, in the same schema as ``base_spans_sql``."""
    return f"concat({', '.join(_regex_matches_sql(text, kind, pattern) for kind, pattern in CANDIDATE_PATTERNS.items())})"


def features(candidate: str) -> str:
    """Return SQL for an integer feature vector describing a candidate's format and context."""
    value, before, after = (
        f"{candidate}.{field}" for field in ("value", "before", "after")
    )
    count_patterns = ("[0-9]", "[a-z]", "[A-Z]", " ", "[.]", "-", ":", "[0-9][A-Za-z]")
    format_patterns = (
        r"^[+(]",
        r"^0",
        r"^[0-9A-Fa-f]++$",
        r"^[0-9]{3}[ .-][0-9]{2,3}[ .-][0-9]{4}$",
        r"^[0-9]{1,3}(?:[ .][0-9]{3})++$",
        r"^(?:19|20)[0-9]{2}[-./]?[01][0-9][-./]?[0-3][0-9]",
        r"^(?:AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abps]-)",
        r"\.(?:png|jpe?g|gif|svg|js|css|[0-9]++)$",
        r"[0-9A-Fa-f]{3}:",
        r"^(?:(?:19|20)[0-9]{2}\D?)++$",
    )
    feature_exprs = [
        *(f"{candidate}.kind = '{kind}'" for kind in CANDIDATE_PATTERNS),
        f"length({value})",
        *(f"regexp_count({value}, r'{pattern}')" for pattern in count_patterns),
        *(f"{value} RLIKE r'{pattern}'" for pattern in format_patterns),
        luhn_check_sql(value),
        *(
            rf"{before} RLIKE r'{_build_keyword_pattern(cues)}\P{{L}}*+(?:\p{{L}}++\P{{L}}*+){{0,2}}$'"
            for cues in CUES.values()
        ),
        rf"{before} RLIKE r'[=:] ?[\x22\x27]?$'",
        rf"{before} RLIKE r'(?:[\w/#]|\w[.,-])\z'",
        rf"{after} RLIKE r'^[.,/-]?\w'",
        f"{after} RLIKE r'^ ?{_build_keyword_pattern(UNITS)}'",
    ]
    return f"array({', '.join(f'int({feature})' for feature in feature_exprs)})"


def luhn_check_sql(number: str) -> str:
    """Return a SQL predicate that tests whether the digits in ``number`` pass the Luhn checksum."""
    digits = f"regexp_replace({number}, '[^0-9]', '')"
    term = "ascii(if(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))) - ascii('0')"
    terms = f"transform(split(reverse({digits}), ''), (digit, place) -> {term})"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"


def _regex_matches_sql(text: str, kind: str, pattern: str) -> str:
    """Return SQL for the leftmost non-overlapping matches, with offsets derived from cumulative match and gap lengths."""
    end_offsets = prefix_scan_sql(
        "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "try_add"
    )
    match_struct = (
        f"named_struct('kind', '{kind}', 'start', ends[i] - length(hit), 'end', ends[i], 'value', hit, "
        f"'before', right(gaps[i], {_CONTEXT_CHARS}), 'after', left(gaps[i + 1], {_CONTEXT_CHARS}))"
    )
    spans = sql_let(
        "gaps",
        f"split({text}, r'{pattern}', -1)",
        sql_let("ends", end_offsets, f"transform(hits, (hit, i) -> {match_struct})"),
    )
    return sql_let(
        "hits",
        f"regexp_extract_all({text}, r'{pattern}', 0)",
        f"if(size(hits) = 0, array(), {spans})",
    )


def _build_keyword_pattern(keywords: tuple[str, ...]) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
