"""Tests for secret spans against Python regexes, and for incremental scans using the ledger. All credentials are fake."""

import dataclasses
import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import col, format_string, lit

from tests.helpers import assert_matches_sql, get_executed_plan_nodes
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents
from thinfile.errors import InvalidInputError
from thinfile.llm import queries, queries_sql, secret_scan
from thinfile.llm.secret_scan import BASE_RULES, LEDGER_TABLE, RULES, scan_secrets
from thinfile.operators import joins
from thinfile.sources.store import Store

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def reference_findings(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def read_scanned_pairs(spark, ledger_path):
    rows = Store(spark, ledger_path).read(LEDGER_TABLE).collect()
    return sorted((row.blob, rule) for row in rows for rule in row.rules)


def expected_scan_pairs(texts, rules):
    return [
        (hashlib.sha256(text.encode()).hexdigest(), rule.version)
        for text in texts
        for rule in rules
    ]


@pytest.mark.parametrize("broadcast_rows", [100_000, 1])
def test_spans_match_reference_regex_search(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        "'",
        '"',
        "🙂",
        "\n",
    ]
    fragments += ["AKIA", "ABCD1234", "0a1b2c3d4e5f"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(500)]
    texts += [
        "token=token:abcdefgh",
        "é🙂 secret=abcdef " * 20_000,
        "f" * 300_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        *((None, text) for text in texts[:50]),
        *[(7, "passwd: hunter22")] * 400,
    ]
    docs = documents(spark, rows).withColumns(
        {"findings": lit("old"), "_salt": col("text")}
    )
    results = scan_secrets(docs, rules=BASE_RULES).collect()
    assert sorted(repr((row.doc_id, row["_salt"])) for row in results) == sorted(
        map(repr, rows)
    )
    for row in results:
        assert row.findings == reference_findings(row["_salt"]) and {
            row[name] for name in CONFLICTING_COLUMNS
        } == {"extra"}


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    texts = ["🙂 Token = '" + "ab" * 12 + "'", "password=short", None]
    documents(spark, enumerate(texts)).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = queries.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected_spans = ["assign:2:35,hex:11:35", "", ""]
    assert [row.spans for row in results] == expected_spans and [
        row.n_assign for row in results
    ] == [1, 0, 0]
    assert [row.base_sha256 for row in results] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert dataclasses.replace(RULES[0], whole_match=False).version != RULES[0].version


def test_extended_rules_detect_additional_secret_kinds(spark):
    secrets = {
        "private_key": (
            "-----BEGIN RSA PRIVATE KEY-----\n",
            "TWFkZSB1cA\n" * 4 + "Zm9y==",
            "\n-----END RSA",
        ),
        "web_token": ("jwt é ", "eyJtYWRlIjoidXAi.eyJtYWRlIjoidXAi.c2ln", " end"),
        "bearer": ("Authorization: Bearer ", "made-up.made-up.made-up==", "\n"),
        "url_password": (
            "see https://me:",
            "made:up",
            "@example.com/ or https://example.com:80/a@b",
        ),
    }
    docs = documents(
        spark, [(0, "".join(parts), kind) for kind, parts in secrets.items()], "kind"
    )
    for row in scan_secrets(docs).collect():
        prefix, secret, _ = secrets[row.kind]
        assert row.findings == [(row.kind, len(prefix), len(prefix + secret))]


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    leak = "token = abcdef"
    fixed = "token = $TOKEN"
    new_leak = "secret: 0123456789"
    history = [(1, leak, "app.cfg"), (2, fixed, "app.cfg"), (2, leak, "backup/app.cfg")]

    def find_leaks(rows, rules):
        results = scan_secrets(
            documents(spark, rows, "path"), tmp_path, rules
        ).collect()
        return sorted((row.doc_id, row.path) for row in results if row.findings)

    assert (
        find_leaks(history, RULES)
        == find_leaks(history, RULES)
        == [(1, "app.cfg"), (2, "backup/app.cfg")]
    )
    assert read_scanned_pairs(spark, tmp_path) == sorted(
        expected_scan_pairs([leak, fixed], RULES)
    )

    history += [(3, leak, "moved.cfg"), (3, new_leak, "new.cfg")]
    assert len(find_leaks(history, RULES)) == 4
    known_pairs = expected_scan_pairs([leak, fixed, new_leak], RULES)
    assert read_scanned_pairs(spark, tmp_path) == sorted(known_pairs)

    stricter_rule = dataclasses.replace(RULES[0], min_chars=8)
    assert find_leaks(history, [stricter_rule, *RULES[1:]]) == [(3, "new.cfg")]
    assert read_scanned_pairs(spark, tmp_path) == sorted(
        known_pairs + expected_scan_pairs([leak, fixed, new_leak], [stricter_rule])
    )
    assert "0123456789" not in str(Store(spark, tmp_path).read(LEDGER_TABLE).collect())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_incremental_scan_does_not_shuffle_unrelated_ledger_rows(spark, tmp_path):
    history_df = spark.range(0, 5_000, 1, 2).select(
        format_string("token=made-up-%d", "id").alias("text")
    )
    scan_secrets(history_df, tmp_path)
    commit_df = documents(spark, enumerate(["token=made-up-7", "token=made-up-anew"]))
    unscanned_df = secret_scan._find_unscanned_blobs(
        commit_df.select(secret_scan.blob_hash()), Store(spark, tmp_path), RULES
    )
    result_df = scan_secrets(commit_df, tmp_path)
    assert len(unscanned_df.collect()) == 1
    assert sorted(row.findings for row in result_df.collect()) == [
        [("assign", 0, 15)],
        [("assign", 0, 18)],
    ]
    nodes = get_executed_plan_nodes(unscanned_df) + get_executed_plan_nodes(result_df)
    assert max(metrics.get("shuffleRecordsWritten", 0) for _, metrics in nodes) == 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_scan_plan_has_one_shuffle_and_no_python_udfs(spark, small, capsys):
    blobs_df = (
        Store(spark, small)
        .read("documents")
        .select(secret_scan.blob_hash(), "text")
        .dropDuplicates(["blob"])
    )
    secret_scan.scan_blobs(
        blobs_df.withColumn("rules", lit([rule.version for rule in RULES])), RULES
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_sample_documents_match_sql(spark, medium):
    result_df = queries.document_secrets(spark, medium)
    assert_matches_sql(result_df.drop("spans"), medium, queries_sql.BASE_SECRETS_SQL)
    assert not result_df.where("n_assign > 0 AND spans LIKE 'assign:%,hex:%'").isEmpty()


def test_accepts_empty_input_and_rejects_duplicate_rule_kinds(spark):
    assert scan_secrets(documents(spark, []).select("text")).collect() == []
    with pytest.raises(InvalidInputError, match="kind of its own"):
        scan_secrets(documents(spark, []), rules=RULES[:1] * 2)
