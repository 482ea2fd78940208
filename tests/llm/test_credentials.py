"""Test the secret scanner against a brute-force pairwise comparison of matches. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

from platewatch.llm import credentials
from platewatch.llm.corpus import read_documents
from platewatch.llm.credentials import RULES, SECRET, find_secrets, secret_report
from platewatch.sources.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_physical_plan

ACCESS_KEY_ID = "AKIA" + "MADEUP" * 3
SECRET_ACCESS_KEY = "madeUP/k" * 5
FRAGMENTS = [
    *(
        ACCESS_KEY_ID,
        SECRET_ACCESS_KEY,
        "AKIASHORT",
        "0123456789abcdef",
        "123456789abcdef",
        "user=ann",
        "Host: db.test:5432",
        "😀é",
    ),
    *(
        "password=",
        "Token : '",
        'API_KEY":"',
        "ſecret=",
        "hunter2",
        "a-long-made-up-value",
        "pg://ann:pw1@db.test/x",
    ),
    *(" ", " ", " ", " ", "\n", "\n\n", "\n[other]\n", " and so on" * 3),
]


def find_credentials_brute_force(text: str, max_distance: int) -> list[tuple]:
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n(?=[ \t\r]*(\n|\[\w+\]))", text)
    ]
    candidates = [
        (match, rule, sum(offset <= match.start() for offset in scope_boundaries))
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.shortest <= len(match[rule.value_group]) <= rule.longest
    ]
    spans = []
    for match, rule, scope in sorted(
        candidates, key=lambda candidate: candidate[0].start()
    ):
        roles = {
            other_rule.role
            for other, other_rule, other_scope in candidates
            if other_scope == scope
            and (rule.role == SECRET) != (other_rule.role == SECRET)
            and max(other.start() - match.end(), match.start() - other.end())
            <= max_distance
        }
        if roles or not rule.weak:
            spans.append(
                (rule.kind, *match.span(), match.start(rule.value_group), sorted(roles))
            )
    return spans


def test_random_texts_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(400)]
    spans_by_doc = dict(find_secrets(documents(spark, texts), reach=25).collect())
    assert [list(map(tuple, spans_by_doc[doc_id])) for doc_id in range(400)] == [
        find_credentials_brute_force(text, 25) for text in texts
    ]
    assert {span.kind for spans in spans_by_doc.values() for span in spans} == {
        rule.kind for rule in RULES
    }


def test_weak_matches_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        "password=hunter2": [],
        "user=ann host=db.test https://db.test/": [],
        f"password=hunter2 {SECRET_ACCESS_KEY}": [],
        "user=ann\npassword=hunter2": ["login", "short_secret"],
        "user=ann\n \npassword=hunter2": [],
        "[a]\nhost=db.test\n[b]\npassword=hunter2": [],
        f"{ACCESS_KEY_ID}{' ' * 300}{SECRET_ACCESS_KEY}": ["access", "secret_key"],
        f"{ACCESS_KEY_ID}{' ' * 301}{SECRET_ACCESS_KEY}": ["access"],
        "see pg://ann:hunter2@db.test/x.": ["url", "url_secret"],
        "token: token: a-long-made-up-value": [],
    }
    spans_by_doc = dict(find_secrets(documents(spark, cases)).collect())
    assert {
        text: [span.kind for span in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(cases)
    } == cases


def test_edge_case_rows_are_scanned_independently_without_python_udfs(
    spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        credentials,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "user=ann",
        "password=hunter2",
        "f" * 200_000,
        ACCESS_KEY_ID,
        ACCESS_KEY_ID,
        "user=a token=1234 " * 5000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "row", "matches", "spans", "start"
    )
    result = find_secrets(docs)
    assert sorted(len(row.spans) for row in result.collect()) == [0] * (
        len(texts) - 4
    ) + [1, 1, 1, 10_000]
    assert not re.search(
        "EvalPython|MapIn|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )
    assert find_secrets(documents(spark, [])).collect() == []


def test_sample_corpus_report_matches_regex_reference(spark, sample_dir):
    reference_rules = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    report = {row.doc_id: row for row in secret_report(spark, sample_dir).collect()}
    for doc in read_documents(spark, sample_dir).collect():
        spans_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, doc.text)
                if len(match[1]) >= min_length
            ]
            for kind, (pattern, min_length) in reference_rules.items()
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        )
        assert report[doc.doc_id][1:] == (
            *map(len, spans_by_kind),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert any(row.n_assign for row in report.values())
