"""Finding secrets, including credentials whose parts are only suspicious together. Built-in functions only.

A part is an access identifier, a secret or an endpoint. Strong parts are always reported. A weak one, such as a
user name, a short password or a host, is reported only if a complementary part lies near it in the same paragraph:
a secret for an identifier or endpoint, and either of those for a secret.

That interval join is a sort and merge within the row. Nothing is shuffled, and no pairs are formed.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.spans import let, locate_matches, replace_spans, prefix_scan

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern for parts of one role, searched only in texts that hold one of its ``clues``.

    A match that also matches ``strong`` is reported as ``kind``. Otherwise it is a weak part if it matches ``weak``,
    and is then reported under the name of its role.
    """

    role: str
    pattern: str
    clues: tuple[str, ...] = ("",)
    kind: str | None = None
    strong: str = ""
    weak: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_CHARS = (":", "=")
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_ASSIGNED_VALUE = rf"""^[^:=]*[:=]\x20*["']?{_VALUE_CHAR}"""
_NAME_START = "(?i)(?<![a-z])"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_TOKEN_CHAR}*[{kind}])" for kind in ("a-z", "A-Z", "0-9")
)

# Spans that start together are reported in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        SECRET,
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}({_VALUE_CHAR}+)",
        _ASSIGNMENT_CHARS,
        kind="assign",
        strong=f"{_ASSIGNED_VALUE}{{8}}",
        weak=f"{_ASSIGNED_VALUE}{{3}}",
    ),
    CredentialPattern(IDENTIFIER, "AKIA[A-Z0-9]{12,}", ("AKIA",), kind="access"),
    CredentialPattern(SECRET, "[0-9a-f]{32,}", kind="hex"),
    CredentialPattern(
        IDENTIFIER,
        rf"{_NAME_START}(user(_?name|_?id)?|uid|login|account|(client|app|key)_?id){_ASSIGNMENT_OPERATOR}[\w.@-]{{2,}}",
        _ASSIGNMENT_CHARS,
    ),
    CredentialPattern(
        SECRET,
        rf"""{_NAME_START}(pwd|pw|pass(phrase|code)?|pin|auth){_ASSIGNMENT_OPERATOR}[^\s"',;]{{3,}}""",
        _ASSIGNMENT_CHARS,
    ),
    CredentialPattern(
        SECRET,
        f"(?i)(access|account|private|secret)[_-]?key{_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{8,}}",
        _ASSIGNMENT_CHARS,
    ),
    # The user and password in front of a URL's host.
    CredentialPattern(SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", ("://",)),
    # A word of twenty or more characters that mixes both cases and digits.
    CredentialPattern(
        SECRET,
        rf"""(?<![^\s"',(])(?={_TOKEN_CHAR}{{20}}){_MIXED_CHARS_LOOKAHEAD}{_TOKEN_CHAR}+=*""",
    ),
    CredentialPattern(
        ENDPOINT, r"""(?i)(?<![a-z0-9+])[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", ("://",)
    ),
    CredentialPattern(
        ENDPOINT,
        rf"{_NAME_START}(host(name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[a-z0-9.-]++(:\d+)?(?!:/)",
        _ASSIGNMENT_CHARS,
    ),
)

_PARAGRAPH_END = CredentialPattern(BOUNDARY, r"\n[\x20\t\r]*\n")


def find_secrets(
    docs: DataFrame,
    reach: int = 200,
    parts: tuple[CredentialPattern, ...] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Every row with its ``secrets``: each a ``kind``, a ``start`` and an exclusive ``end`` in code points.

    They are ordered by start, and then as ``parts`` lists them. Parts are near if at most ``reach`` code points lie
    between them. Texts are searched whole; a null or empty one has no secrets. Rows do not affect each other, so
    repeated rows stay repeated and no rows give no rows. A column named ``secrets`` is replaced.
    """
    return docs.withColumn(
        "secrets", secret_spans(F.col("text").cast("string"), reach, parts)
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", reach: int = 200
) -> DataFrame:
    """Every row with the spans of ``find_secrets`` in its ``text`` replaced by a marker. Null stays null."""
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", replace_spans(text, secret_spans(text, reach), marker)
    )


def secret_spans(
    text: Column,
    reach: int = 200,
    parts: tuple[CredentialPattern, ...] = CREDENTIAL_PATTERNS,
) -> Column:
    """The column that ``find_secrets`` adds."""
    candidates = _concat_arrays(
        *[_find_candidates(text, part, rank) for rank, part in enumerate(parts)]
    )

    def link(found: Column) -> Column:
        in_order = F.sort_array(
            _concat_arrays(found, _find_candidates(text, _PARAGRAPH_END, len(parts)))
        )
        linked = let(in_order, lambda ordered: _filter_strong_or_linked(ordered, reach))
        return F.when(F.size(found) > 0, linked).otherwise(found)

    reported = let(candidates, link)
    return F.transform(
        reported,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def _concat_arrays(*lists: Column) -> Column:
    return F.flatten(_filter_nulls(F.array(*lists)))


def _filter_nulls(values: Column) -> Column:
    return F.filter(values, lambda value: value.isNotNull())


def _find_candidates(text: Column, part: CredentialPattern, rank: int) -> Column:
    """The strong and weak matches of a part, as structs that sort in the order of the report."""

    def describe(match: Column, end: Column) -> Column:
        is_strong = match.rlike(part.strong) if part.kind else F.lit(False)
        fields = {
            "start": end - F.length(match),
            "rank": F.lit(rank),
            "end": end,
            "kind": F.when(is_strong, part.kind).otherwise(part.role),
            "role": F.lit(part.role),
            "is_strong": is_strong,
        }
        return F.when(
            is_strong | match.rlike(part.weak), F.struct(*alias_columns(fields))
        )

    has_clue = reduce(operator.or_, map(text.contains, part.clues))
    return F.when(has_clue, _filter_nulls(locate_matches(text, part.pattern, describe)))


def _filter_strong_or_linked(ordered: Column, reach: int) -> Column:
    """The candidates to report, of a sorted list that also holds the ends of paragraphs.

    Each paragraph is shifted more than ``reach`` away from the one before, which puts it out of range.
    """
    is_boundary = F.transform(
        ordered, lambda span: (span["role"] == BOUNDARY).cast("long")
    )

    def shift(span: Column, paragraph: Column) -> Column:
        moved = {
            name: span[name] + paragraph * (reach + 1) for name in ("start", "end")
        }
        return F.struct(*alias_columns({**moved, "role": span["role"]}))

    def is_linked(spans: Column) -> Column:
        to_secret = _has_nearby_partner(spans, (IDENTIFIER, ENDPOINT), (SECRET,), reach)
        to_owner = _has_nearby_partner(spans, (SECRET,), (IDENTIFIER, ENDPOINT), reach)
        return F.zip_with(to_secret, to_owner, lambda first, second: first | second)

    linked = let(
        F.zip_with(ordered, prefix_scan(is_boundary, operator.add), shift), is_linked
    )
    return _filter_nulls(
        F.zip_with(
            ordered, linked, lambda span, near: F.when(span["is_strong"] | near, span)
        )
    )


def _has_nearby_partner(
    spans: Column, roles: tuple[str, ...], partners: tuple[str, ...], reach: int
) -> Column:
    """For each sorted span, whether it has one of the ``roles`` and a span of the ``partners`` within reach.

    It is enough to look at the furthest end of the partners before it, and the first start of those after it.
    """

    def of_partners(edge: str) -> Column:
        return F.transform(
            spans, lambda span: F.when(span["role"].isin(*partners), span[edge])
        )

    ends_before = prefix_scan(of_partners("end"), F.greatest)
    starts_after = F.reverse(prefix_scan(F.reverse(of_partners("start")), F.least))
    closest = F.zip_with(
        ends_before,
        starts_after,
        lambda end, start: F.struct(end.alias("end"), start.alias("start")),
    )

    def is_near(span: Column, partner: Column) -> Column:
        distance = F.least(
            span["start"] - partner["end"], partner["start"] - span["end"]
        )
        return span["role"].isin(*roles) & (distance <= reach)

    return F.zip_with(spans, closest, is_near)
