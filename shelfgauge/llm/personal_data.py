"""Personal data (PII) detection and masking with exact rules and a semi-Markov CRF.

The rules detect email addresses, IPv4 addresses, card numbers and international phone numbers. The
model adds entities that no single pattern covers: national phone formats, obfuscated addresses,
IPv6, bank and social security numbers, credentials, street addresses and names introduced by a
contextual cue. It labels every text in full.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from shelfgauge.functions.sql import unique_column_name
from shelfgauge.llm.entity_examples import generate_synthetic_examples
from shelfgauge.llm.semi_crf import SegmentModel, Span, passes_luhn
from shelfgauge.llm.shipping import broadcast_model
from shelfgauge.llm.texts import map_texts

RULE_KINDS = ("email", "ip", "card", "phone")

# A predicted entity must be about e^2 times as likely as no entity.
MARGIN = 2.0

# Written so that no pattern scans a long run of letters or digits more than once.
_EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# All four patterns require a digit or "@", so texts with neither can skip the rules.
_RULE_PREFILTER_PATTERN = "[0-9@]"

_SPANS_SCHEMA = "spans ARRAY<STRUCT<kind STRING, start INT, end INT, by_rule BOOLEAN>>"


@cache
def default_model() -> SegmentModel:
    """Return the default model, training it on the built-in synthetic examples on first use."""
    return SegmentModel.fit(generate_synthetic_examples(5_000))


def fit_model(labelled_df: DataFrame, *, max_examples: int = 20_000) -> SegmentModel:
    """Train on the built-in examples and a sample of at most `max_examples` labelled rows.

    `labelled_df` has sentences in `text` and their entities in `spans`, as (kind, start, end).
    """
    sample_df = (
        labelled_df.where("text IS NOT NULL")
        .orderBy(xxhash64("text"))
        .limit(max_examples)
    )
    custom_examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sample_df.select("text", "spans").collect()
    ]
    return SegmentModel.fit(generate_synthetic_examples(5_000) + custom_examples)


def find_personal_data(
    docs: DataFrame,
    model: SegmentModel | None = None,
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns and detected PII `spans` (kind, start, end, by_rule).

    Offsets are in code points. Spans are sorted by start, with ties in `RULE_KINDS` order. Rule
    spans are always included and may overlap each other; model spans are added only if they do not
    overlap a rule span. No shuffle is needed.

    Null and empty texts have no spans, long texts are scanned in full, and duplicate rows are
    preserved. Empty input yields an empty result, and `spans` replaces any `keep` column of the
    same name.
    """
    get_model = broadcast_model(docs.sparkSession, model or default_model())
    return map_texts(
        docs, lambda texts: [_detect_spans(texts, get_model())], _SPANS_SCHEMA, keep
    )


def mask_personal_data(docs: DataFrame, model: SegmentModel | None = None) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as <EMAIL>.

    Overlapping spans are merged into one placeholder with the kind of the earliest span. Null text
    stays null, and all other columns are unchanged. No shuffle is needed.
    """
    get_model = broadcast_model(docs.sparkSession, model or default_model())
    masked_col = unique_column_name("masked", docs)

    def mask_batch(texts):
        detections = zip(texts, _detect_spans(texts, get_model()))
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in detections
            ]
        ]

    masked_df = map_texts(docs, mask_batch, f"{masked_col} STRING", docs.columns)
    return masked_df.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost matches that pass validation, sorted by start and then kind."""
    spans = list(_find_emails(text))
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            spans.append(Span("ip", *match.span()))
    for match in _CARD_PATTERN.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *match.span()))
    for match in _PHONE_PATTERN.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            spans.append(Span("phone", *match.span()))
    return sorted(spans, key=lambda span: span.start)


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for match in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = match.start() + 1
        if start < match.start():
            min_start = match.end()
            yield Span("email", start, match.end())


def _detect_spans(texts: pa.Array, model: SegmentModel) -> list[list[tuple]]:
    spans_by_row = [[] for _ in range(len(texts))]
    rule_coverage = {}
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _RULE_PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        rule_coverage[row] = bytearray(len(text))
        for kind, start, end in find_rule_spans(text):
            spans_by_row[row].append((kind, start, end, True))
            rule_coverage[row][start:end] = b"\x01" * (end - start)
    for row, (kind, start, end) in model.decode(texts, MARGIN):
        if not any(rule_coverage.get(row, b"")[start:end]):
            spans_by_row[row].append((kind, start, end, False))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
