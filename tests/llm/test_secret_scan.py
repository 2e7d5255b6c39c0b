from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.samples import (
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    generate_text,
)
from tillbook.llm import crf, queries, secret_scan
from tillbook.llm.secret_examples import generate_synthetic_texts
from tillbook.llm.secret_scan import fit_secret_tagger, redact_secrets, scan_secrets

# All credentials in this file are fake test values.
HEX_SECRET = "0f3a9c1d7b2e48a6c5d90e1f2a3b4c5d"
ACCESS_KEY = "AKIA" + "TEST0FAKE1KEY234"
RANDOM_SECRET = "q7Zr2LmX9vKd4TbW8sNc1HyP6fGj3AeU"


@pytest.fixture(scope="module")
def tagger(spark, medium_tables):
    return fit_secret_tagger(spark.read.parquet(f"{medium_tables}/documents.parquet"))


def collect_secret_spans(spark, tagger, texts, values_only=False):
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), tagger, values_only)
    return [
        [tuple(span) for span in row.spans]
        for row in scanned_df.orderBy("doc_id").collect()
    ]


def path_score(path, scores, transitions):
    tag_pairs = pairwise([crf.OUTSIDE, *path, crf.OUTSIDE])
    return (
        sum(transitions[pair] for pair in tag_pairs)
        + scores[path, range(len(path))].sum()
    )


@pytest.mark.parametrize("seed", range(20))
def test_decode_returns_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, 3, (3, 12)) + [[seed / 4], [0], [0]]
    model = crf.CRFModel(weights, rng.normal(size=(3, 3)))
    offsets = [0, 5, 5, 6, 12]
    tags = model.decode(np.arange(12)[None], np.array(offsets))
    for start, end in pairwise(offsets):
        paths = map(list, product(crf.TAGS, repeat=end - start))
        scores = weights[:, start:end]
        best_path = max(
            paths, key=lambda path: path_score(path, scores, model.transitions)
        )
        assert tags[start:end].tolist() == best_path


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 4))
    transitions = rng.normal(size=(3, 3))
    tag_weights = np.zeros((3, 4))
    transition_weights = np.zeros((3, 3))
    for path in map(list, product(crf.TAGS, repeat=4)):
        path_weight = np.exp(path_score(path, scores, transitions))
        tag_weights[path, range(4)] += path_weight
        np.add.at(transition_weights, ([0, *path], [*path, 0]), path_weight)
    tag_marginals, transition_marginals = crf._compute_marginals(
        scores[:, :, None], transitions
    )
    assert np.allclose(tag_marginals[:, :, 0], tag_weights / tag_weights[:, 0].sum())
    assert np.allclose(
        transition_marginals, transition_weights / tag_weights[:, 0].sum()
    )


@pytest.mark.parametrize(
    ("values_only", "of_first_text"),
    [
        (
            False,
            [
                ("assign", 3, 44),
                ("hex", 12, 44),
                ("assign", 50, 80),
                ("access", 60, 80),
            ],
        ),
        (
            True,
            [
                ("assign", 12, 44),
                ("hex", 12, 44),
                ("assign", 60, 80),
                ("access", 60, 80),
            ],
        ),
    ],
)
def test_scan_returns_all_regex_spans(spark, tagger, values_only, of_first_text):
    texts = [
        f"😀é token = \"{HEX_SECRET}\" and API_KEY':'{ACCESS_KEY}'",
        "password=short passwd: sixsix secret=token=abcdefgh Token\t= nothing",
        f"{ACCESS_KEY[:-1]} x{ACCESS_KEY}x {HEX_SECRET[:23]} z{HEX_SECRET[:24]}z {HEX_SECRET.upper()}",
        "toKen=abcdefgh ſecret=abcdefgh secret=token :abcdefgh",
        f"{generate_text(200_000, 3)} apikey={HEX_SECRET}",
    ]
    actual = collect_secret_spans(spark, tagger, texts, values_only)
    assert actual[0] == of_first_text
    for text, spans in zip(texts, actual):
        regex_spans = [span for span in spans if span[0] != "tagged"]
        assert regex_spans == plain.find_pattern_spans(text, values_only)


def test_tagger_detects_secrets_missed_by_regexes(spark, tagger):
    cases = {
        "envoyé à 漢字 with Authorization: Bearer {} today": RANDOM_SECRET,
        "the session is {} for now": f"{RANDOM_SECRET}.{RANDOM_SECRET[::-1]}.{RANDOM_SECRET.swapcase()}",
        "open mysql://root:{}@10.0.0.1/test first": "Tulip4827",
        'set db_pwd = "{}" there': "lantern93",
        "{}": HEX_SECRET.upper(),
    }
    texts = [template.format(secret) for template, secret in cases.items()]
    for text, secret, spans in zip(
        texts, cases.values(), collect_secret_spans(spark, tagger, texts)
    ):
        assert [(kind, text[start:end]) for kind, start, end in spans] == [
            ("tagged", secret)
        ]


def test_tagger_predicts_exact_spans_on_held_out_examples(tagger):
    texts, secret_spans = zip(*generate_synthetic_texts(1000, seed=7))
    expected = {
        (row, *span) for row, spans in enumerate(secret_spans) for span in spans
    }
    tagged_spans = secret_scan._find_tagged_spans(pa.array(texts), tagger)
    actual = {
        (row, start, end)
        for row, spans in enumerate(tagged_spans)
        for _, start, end in spans
    }
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_benign_texts_have_no_false_positives(spark, tagger):
    texts = [
        "Write to ann.12@mail3.example.com or call +1 (555) 555-0100 from 10.20.30.40.",
        "The secret of a good password is length. Version 2.0 appeared on 2024-03-01.",
        'retries = 3\nname = "internationalization"\nsee /usr/share/doc/python3/index.html',
        "Donaudampfschifffahrtsgesellschaftskapitän getElementsByTagName(SHOUTING_CONSTANT)",
    ]
    assert collect_secret_spans(spark, tagger, texts) == [[]] * len(texts)


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, tagger):
    texts = [
        f'é token = "{HEX_SECRET}" or {ACCESS_KEY}',
        RANDOM_SECRET,
        "plain words",
        None,
    ]
    redacted_df = redact_secrets(documents(spark, enumerate(texts)), tagger)
    assert [tuple(row) for row in redacted_df.orderBy("doc_id").collect()] == [
        (0, 'é token = "[REDACTED]" or [REDACTED]', 2),
        (1, "[REDACTED]", 1),
        (2, "plain words", 0),
        (3, None, 0),
    ]
    assert scan_secrets(redacted_df, tagger).where("size(spans) > 0").count() == 0


def test_scan_returns_one_result_per_edge_case_row(spark):
    df = make_edge_case_documents(spark)
    rows = scan_secrets(df, fit_secret_tagger(df)).collect()
    assert [(row.spans, row.rank) for row in rows] == [([], "my rank")] * len(
        make_edge_case_rows()
    )


def test_tagger_fitted_on_empty_corpus_detects_secrets(spark):
    tagger = fit_secret_tagger(documents(spark, []))
    assert collect_secret_spans(spark, tagger, []) == [] and collect_secret_spans(
        spark, tagger, [None, ""]
    ) == [[], []]
    assert collect_secret_spans(spark, tagger, [f"use {RANDOM_SECRET} here"]) == [
        [("tagged", 4, 36)]
    ]


def test_corpus_findings_match_reference(spark, medium_tables, corpus):
    rows = queries.secret_findings(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        spans = plain.find_pattern_spans(corpus[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:]) == [
            *counts,
            plain.sha256_hex(serialized_spans),
            serialized_spans,
            0,
        ]
