"""Detect and redact passwords, keys and tokens.

Three regex patterns detect the simple cases. A conditional random field (CRF) then assigns each
token a BIO (begin, inside, outside) tag to find secrets that the patterns miss. It is trained on a
corpus sample labelled by the patterns, and on synthetic examples of other formats.
"""

import re
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    Tokens,
    rebatch_by_size,
    to_flat_buffer,
    to_list_array,
    tokens_of,
)
from tillbook.llm.crf import BEGIN, INSIDE, OUTSIDE, PADDING, CRFModel, fit_crf
from tillbook.llm.secret_examples import generate_synthetic_texts
from tillbook.llm.secret_features import (
    FEATURE_COUNT,
    ROLE_IDS,
    TEMPLATE_SIZES,
    TOKEN_BYTE_CLASSES,
    extract_token_features,
)
from tillbook.llm.tables import (
    sample_approx,
    sample_at_most,
    materialize_compressed,
    with_computed_columns,
)

# Maps each kind to a regex whose last group captures the secret, and the minimum secret length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)
SPANS_SCHEMA = "spans array<struct<kind string, start bigint, end bigint>>"
PLACEHOLDER = "[REDACTED]"

SAMPLE_DOCUMENTS = 20_000
MAX_EXCERPTS = 2000
SYNTHETIC_TEXT_COUNT = 2000
# An excerpt is a training sequence made of the tokens at these offsets from an anchor token.
EXCERPT_OFFSETS = np.arange(-6, 10)

Span = tuple[str, int, int]


def fit_secret_tagger(
    documents: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    max_excerpts: int = MAX_EXCERPTS,
    seed: int = 42,
) -> CRFModel:
    """Fit the CRF on synthetic texts and on excerpts from the documents' `text` column.

    Samples about `sample_size` documents by `doc_id`, then at most `max_excerpts` distinct excerpts
    from them. Null texts produce no excerpts. With no documents, only synthetic texts are used.
    """

    def extract_batch_excerpts(batches):
        for batch in rebatch_by_size(batches, "text"):
            pattern_spans = _find_pattern_spans(batch["text"], values_only=True)
            spans = [[span[1:] for span in text_spans] for text_spans in pattern_spans]
            rows = _extract_excerpts(batch["text"], spans, fully_labelled=False)
            bounds = np.arange(len(rows) + 1) * rows.shape[1]
            yield pa.record_batch({"excerpt": to_list_array(rows.ravel(), bounds)})

    sample = sample_approx(documents, sample_size, "doc_id")
    excerpts = sample.select(F.col("text").cast("string")).mapInArrow(
        extract_batch_excerpts, "excerpt array<smallint>"
    )
    excerpts = sample_at_most(
        materialize_compressed(excerpts.distinct(), "excerpts"), max_excerpts, "excerpt"
    )
    corpus_data = pc.list_flatten(excerpts.toArrow()["excerpt"]).to_numpy()
    training_data = np.append(_generate_synthetic_excerpts(seed), corpus_data)
    by_template = training_data.reshape(
        -1, len(TEMPLATE_SIZES) + 1, len(EXCERPT_OFFSETS)
    ).transpose(1, 2, 0)
    return fit_crf(
        np.ascontiguousarray(by_template[:-1]), by_template[-1], FEATURE_COUNT
    )


def scan_secrets(
    documents: DataFrame, tagger: CRFModel, values_only: bool = False
) -> DataFrame:
    """Add a `spans` column locating the secrets in each row's full `text`.

    Each span has a `kind`, and a `start` and exclusive `end` in code points. Spans are sorted by
    start, then in `KINDS` order. All regex spans are kept and may overlap; a CRF span is added
    unless a regex span contains it. Null or empty text has no spans. Rows are not deduplicated, and
    an existing `spans` column is replaced.

    A regex span covers the full match, which for an assignment includes the name to show what was
    leaked. With `values_only`, it covers only the secret value.
    """
    return with_computed_columns(
        documents,
        SPANS_SCHEMA,
        lambda batch: [_find_all_spans(batch["text"], tagger, values_only)],
    )


def redact_secrets(
    documents: DataFrame, tagger: CRFModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the values `scan_secrets` detects in `text` with `placeholder`, and add `n_secrets`.

    Overlapping spans count as one secret. Everything else is unchanged, and null text stays null.
    """

    def redact_batch(batch):
        texts = batch["text"].to_pylist()
        counts = np.zeros(len(batch), np.int64)
        for row, spans in enumerate(
            _find_all_spans(batch["text"], tagger, values_only=True)
        ):
            if spans:
                segments = _split_around_spans(texts[row], spans)
                texts[row], counts[row] = placeholder.join(segments), len(segments) - 1
        return texts, counts

    return with_computed_columns(
        documents, "text string, n_secrets bigint", redact_batch
    )


def _split_around_spans(text: str, spans: list[Span]) -> list[str]:
    """Return the text segments before, between and after the spans, which must be sorted."""
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return [*segments, text[cursor:]]


def _find_all_spans(
    texts: pa.Array, tagger: CRFModel, values_only: bool
) -> list[list[Span]]:
    all_spans = _find_pattern_spans(texts, values_only)
    for spans, tagged_spans in zip(all_spans, _find_tagged_spans(texts, tagger)):
        starts = [start for _, start, _ in spans]
        running_max_end = [0, *accumulate((end for _, _, end in spans), max)]
        spans += [
            span
            for span in tagged_spans
            if running_max_end[bisect_right(starts, span[1])] < span[2]
        ]
        spans.sort(key=lambda span: span[1])
    return all_spans


def _find_pattern_spans(texts: pa.Array, values_only: bool) -> list[list[Span]]:
    """Return regex spans per text, sorted by start and kind. An Arrow prefilter skips most texts."""
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        regex = re.compile(pattern, re.ASCII)
        value_group = regex.groups
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, pattern).fill_null(False)
        ):
            spans[row] += [
                (kind, *match.span(value_group if values_only else 0))
                for match in regex.finditer(texts[row].as_py())
                if len(match[value_group]) >= min_length
            ]
    return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]


def _find_tagged_spans(texts: pa.Array, tagger: CRFModel) -> list[list[Span]]:
    tokens = tokens_of(texts, TOKEN_BYTE_CLASSES)
    tags = tagger.decode(extract_token_features(tokens)[0], tokens.bounds)
    continues_span = np.append((tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE), False)
    continues_span[tokens.bounds] = False
    first_tokens = np.flatnonzero((tags != OUTSIDE) & ~continues_span[:-1])
    last_tokens = np.flatnonzero((tags != OUTSIDE) & ~continues_span[1:])
    rows = np.searchsorted(tokens.bounds, first_tokens, side="right") - 1

    spans = [[] for _ in range(len(texts))]
    text_offsets, starts, ends = _to_code_point_offsets(
        texts, tokens.starts[first_tokens], tokens.ends[last_tokens]
    )
    for row, start, end in zip(
        rows, starts - text_offsets[rows], ends - text_offsets[rows]
    ):
        spans[row].append((TAGGED, int(start), int(end)))
    return spans


def _to_code_point_offsets(
    texts: pa.Array, *byte_positions: np.ndarray
) -> list[np.ndarray]:
    """Convert text offsets and `byte_positions` to code point offsets in the concatenated texts."""
    data, offsets = to_flat_buffer(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return [
        positions - np.searchsorted(continuations, positions)
        for positions in (offsets, *byte_positions)
    ]


def _generate_synthetic_excerpts(seed: int) -> np.ndarray:
    texts, spans = zip(*generate_synthetic_texts(SYNTHETIC_TEXT_COUNT, seed))
    return _extract_excerpts(pa.array(texts), spans, fully_labelled=True)


def _extract_excerpts(texts: pa.Array, spans, fully_labelled: bool) -> np.ndarray:
    """Return one row per excerpt, containing its features in template order followed by its tags.

    Excerpts are anchored on each secret, and on each text's middle token and first token containing
    a digit. Unless the texts are `fully_labelled`, excerpts with an unlabelled random-looking token
    are dropped, since that token may be a secret.
    """
    tokens = tokens_of(texts, TOKEN_BYTE_CLASSES)
    features, roles = extract_token_features(tokens)
    tags = _spans_to_tags(texts, tokens, spans)
    text_indices = np.repeat(np.arange(len(texts)), tokens.counts)
    digit_tokens = np.flatnonzero(
        np.isin(roles, [ROLE_IDS["number"], ROLE_IDS["mixed"], ROLE_IDS["random"]])
    )
    middle_tokens = (tokens.bounds[:-1] + tokens.counts // 2)[tokens.counts > 0]
    first_digit_tokens = digit_tokens[
        np.unique(text_indices[digit_tokens], return_index=True)[1]
    ]
    extra_anchors = np.append(middle_tokens, first_digit_tokens)
    anchors = np.append(
        np.flatnonzero(tags == BEGIN), extra_anchors[tags[extra_anchors] == OUTSIDE]
    )

    raw_indices = anchors[:, None] + EXCERPT_OFFSETS
    indices = raw_indices.clip(0, len(tags) - 1)
    in_bounds = (indices == raw_indices) & (
        text_indices[indices] == text_indices[anchors, None]
    )
    excerpt_tags = np.where(in_bounds, tags[indices], PADDING)
    is_ambiguous = (
        (excerpt_tags == OUTSIDE)
        & (roles[indices] == ROLE_IDS["random"])
        & (not fully_labelled)
    )
    is_valid = ~is_ambiguous.any(axis=1) & (excerpt_tags[:, [0, -1]] <= OUTSIDE).all(
        axis=1
    )
    rows = np.concatenate(
        [features[:, indices] * in_bounds, excerpt_tags[None]], dtype=np.int16
    )
    return (
        rows[:, is_valid].swapaxes(0, 1).reshape(-1, len(rows) * len(EXCERPT_OFFSETS))
    )


def _spans_to_tags(texts: pa.Array, tokens: Tokens, spans) -> np.ndarray:
    """Convert each text's sorted spans to BIO tags. A token overlapping a span is part of it."""
    tags = np.full(len(tokens.codes), OUTSIDE, np.int8)
    text_offsets, starts, ends = _to_code_point_offsets(
        texts, tokens.starts, tokens.ends
    )
    for text_offset, text_spans in zip(text_offsets, spans):
        for start, end in text_spans:
            first_token = np.searchsorted(ends, text_offset + start, side="right")
            tags[first_token] = tags[first_token] or BEGIN
            tags[first_token + 1 : np.searchsorted(starts, text_offset + end)] = INSIDE
    return tags
