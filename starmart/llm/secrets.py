"""Credential detection in text, including multi-part credentials whose parts look harmless in isolation.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates are always reported.
Weak ones, such as a user name or a bare random string, are reported only if an interval join pairs them with a
complementary part nearby in the same scope. A scope never spans documents, so the join needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_udf
from starmart.llm.columns import doc_id, text_or_empty

MAX_GAP = 300
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class DetectionRule(NamedTuple):
    """A rule that detects one kind of candidate.

    The candidate is the last capture group of ``pattern``, or the full match if there are no groups. Weak rules
    require a nearby part with one of the roles in ``needs``.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    must_look_random: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"'`,;&<>()\[\]{}$*][^\s"'`,;&<>()\[\]{}]*)"""
_USER_KEYS = (
    "user(?:_?name|_?id)?|login|uid|account(?:_?name|_?id)?|(?:client|app|key)_?id"
)
_PASSWORD_KEYS = "pass(?:word|wd|phrase|code)?|pwd?|pin|secret|(?:secret|access|account|auth|private)_?key"
_KEY_START = r"(?i)(?:\b|_)"

# Patterns must be valid in both Python and RE2. Spans with the same start offset are reported in this order.
RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    DetectionRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", SECRET, r"[0-9a-f]{24,}"),
    DetectionRule(
        "bare_key",
        SECRET,
        r"[A-Za-z0-9+/]{32,}={0,2}",
        needs=(IDENTIFIER,),
        must_look_random=True,
    ),
    DetectionRule(
        "passphrase",
        SECRET,
        rf"{_KEY_START}(?:{_PASSWORD_KEYS}){_ASSIGNMENT_OPERATOR}{_VALUE}",
        3,
        (IDENTIFIER, ENDPOINT),
    ),
    DetectionRule(
        "url_password",
        SECRET,
        r"://[^\s/:@]{0,128}:([^\s/@\[]{1,256})@",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    DetectionRule(
        "user",
        IDENTIFIER,
        rf"{_KEY_START}(?:{_USER_KEYS}){_ASSIGNMENT_OPERATOR}{_VALUE}",
        2,
        (SECRET,),
    ),
    DetectionRule(
        "url_user",
        IDENTIFIER,
        r"://([^\s/:@\[]{1,128}):[^\s/@]{1,256}@",
        needs=(SECRET,),
    ),
    DetectionRule(
        "host",
        ENDPOINT,
        rf"{_KEY_START}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}{_VALUE}",
        2,
        (SECRET,),
    ),
    DetectionRule(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]{1,400}@)?([A-Za-z0-9][A-Za-z0-9.-]*(?::[0-9]+)?)",
        needs=(SECRET,),
    ),
)
STRONG_KINDS = tuple(rule.kind for rule in RULES if not rule.needs)

# A scope ends at a blank line, before a configuration file's [section] and at a --- line.
_SCOPE_END = re.compile(r"\n(?=[ \t]*(?:\[[^\]\n]{1,200}\]|---)?[ \t\r]{0,200}\n)")
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        **dict.fromkeys(["start", "end", "partner", "match_start"], pa.int64()),
    }
)


class Part(NamedTuple):
    start: int
    end: int
    scope: int
    rule: DetectionRule
    match_start: int
    partner: int | None = None


def find_secrets(docs_df: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return ``doc_id`` and the credential ``spans`` for each input row, sorted by start and then by ``RULES`` order.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. ``partner`` is the start of the
    nearest complementary part within ``max_gap`` characters in the same scope, if any; ties go to the earlier part.
    ``match_start`` is the start of the full regex match: for an assignment it points to the name, while ``start``
    points to the value. Matches of the same kind never overlap. Null and empty texts have no spans, and document ids
    do not affect detection.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for row_index, _, parts in _iter_credentials(texts, max_gap):
            spans[row_index] = [
                (part.rule.kind, part.start, part.end, part.partner, part.match_start)
                for part in parts
            ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    scan_udf = text_udf(
        scan_batch,
        "array<struct<kind: string, start: long, end: long, partner: long, match_start: long>>",
    )
    return docs_df.select(doc_id(), scan_udf(text_or_empty()).alias("spans"))


def redacted(
    text: Column, placeholder: str = "[REDACTED]", max_gap: int = MAX_GAP
) -> Column:
    """Replace each contiguous run of spans reported by ``find_secrets`` with ``placeholder``.

    Null texts and texts without credentials are returned unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_index, original, parts in _iter_credentials(texts, max_gap):
            fragments = [original[: parts[0].start]]
            cursor = parts[0].end
            for part in parts:
                if part.start > cursor:
                    fragments.append(original[cursor : part.start])
                cursor = max(cursor, part.end)
            redacted_texts[row_index] = placeholder.join(
                [*fragments, original[cursor:]]
            )
        return pa.array(redacted_texts, pa.string())

    return F.coalesce(text_udf(redact_batch, "string")(text.cast("string")), text)


def _iter_credentials(
    texts: pa.Array, max_gap: int
) -> Iterator[tuple[int, str, list[Part]]]:
    """Yield ``(row_index, text, parts)`` for each text with credentials, using RE2 to prefilter the rules."""
    may_match = np.column_stack(
        [pc.match_substring_regex(texts, rule.pattern) for rule in RULES]
    )
    is_secret_or_strong = [rule.role == SECRET or not rule.needs for rule in RULES]
    for row_index in np.flatnonzero(may_match[:, is_secret_or_strong].any(axis=1)):
        text = texts[row_index].as_py()
        if parts := _link_credential_parts(
            _find_candidates(text, list(compress(RULES, may_match[row_index]))), max_gap
        ):
            yield row_index, text, parts


def _find_candidates(text: str, rules: Sequence[DetectionRule]) -> list[Part]:
    scope_ends = [match.end() for match in _SCOPE_END.finditer(text)]
    parts, seen_spans = [], set()
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if (
                end - start < rule.min_length
                or rule.must_look_random
                and not _looks_random(text[start:end])
            ):
                continue
            if not rule.needs or (start, end) not in seen_spans:
                seen_spans.add((start, end))
                parts.append(
                    Part(
                        start, end, bisect_right(scope_ends, start), rule, match.start()
                    )
                )
    return sorted(parts, key=lambda part: part.start)


def _looks_random(value: str) -> bool:
    return (
        all(
            any(map(predicate, value))
            for predicate in (str.islower, str.isupper, str.isdigit)
        )
        and len(set(value)) >= 16
    )


def _link_credential_parts(parts: list[Part], max_gap: int) -> list[Part]:
    """Pair each part with its nearest complementary part and drop unpaired weak candidates.

    Secrets are resolved first because identifiers and endpoints can only pair with a reported secret.
    """

    def assign_partner(part: Part, indexes: Sequence[_IntervalIndex]) -> Part:
        neighbors = [
            neighbor for index in indexes for neighbor in index.near(part, max_gap)
        ]
        return part._replace(partner=min(neighbors)[1]) if neighbors else part

    def is_reportable(part: Part) -> bool:
        return part.partner is not None or not part.rule.needs

    index_by_role = {
        role: _IntervalIndex([part for part in parts if part.rule.role == role])
        for role in (IDENTIFIER, ENDPOINT)
    }
    parts = [
        (
            assign_partner(
                part, [index_by_role[role] for role in part.rule.needs or index_by_role]
            )
            if part.rule.role == SECRET
            else part
        )
        for part in parts
    ]
    secret_index = _IntervalIndex(
        [part for part in parts if part.rule.role == SECRET and is_reportable(part)]
    )
    return list(
        filter(
            is_reportable,
            (
                (
                    part
                    if part.rule.role == SECRET
                    else assign_partner(part, [secret_index])
                )
                for part in parts
            ),
        )
    )


class _IntervalIndex:
    """One side of the interval join: parts sorted by start, probed by binary search to avoid enumerating pairs."""

    def __init__(self, parts: list[Part]):
        self._parts = parts
        self._starts = [part.start for part in parts]
        self._farthest = list(
            accumulate(
                parts,
                lambda farthest, part: part if part.end > farthest.end else farthest,
            )
        )

    def near(self, part: Part, max_gap: int) -> Iterator[tuple[int, int]]:
        """Yield ``(gap, start)`` for the closest part on each side, if in the same scope and within ``max_gap``."""
        position = bisect_left(self._starts, part.start)
        for neighbor in (
            self._farthest[max(position - 1, 0) : position]
            + self._parts[position : position + 1]
        ):
            gap = max(neighbor.start - part.end, part.start - neighbor.end, 0)
            if neighbor.scope == part.scope and gap <= max_gap:
                yield gap, neighbor.start
