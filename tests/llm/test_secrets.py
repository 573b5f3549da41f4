import pytest
from pyspark.sql import functions as F

from starmart.llm.secrets import find_secrets, redacted
from tests.llm.corpus import make_documents_df, prose

# All credentials in this module are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRET_KEY = "MadeUp0123456789ForThisTestOnlyXyzQwRv/+"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

CASES = {
    "an assignment": ("é😀 API_KEY' : 'abc.def-1'", [("assign", "abc.def-1")]),
    "two kinds at one start": (
        f'token = "{FAKE_HEX_TOKEN}"',
        [("assign", FAKE_HEX_TOKEN), ("hex", FAKE_HEX_TOKEN)],
    ),
    "one character too few": (
        f"token=abcde {FAKE_ACCESS_KEY[:-1]} {FAKE_HEX_TOKEN[:23]}",
        [],
    ),
    "a failed match uses up its text": ("token=token: abcdefg", []),
    "only ascii letters change case": ("toKen=abcdefg", []),
    "a bare key alone": (f"checksum {FAKE_SECRET_KEY} at https://files.example/x", []),
    "a bare key with its identifier": (
        f"{FAKE_ACCESS_KEY},{FAKE_SECRET_KEY}",
        [("access", FAKE_ACCESS_KEY), ("bare_key", FAKE_SECRET_KEY)],
    ),
    "another paragraph": (
        f"{FAKE_ACCESS_KEY}\r\n\r\n{FAKE_SECRET_KEY}",
        [("access", FAKE_ACCESS_KEY)],
    ),
    "another section": ("[one]\nuser = ann\n[two]\npwd = hunt\n", []),
    "just within reach": (
        f"user=ann{' ' * 296}pwd=hunt",
        [("user", "ann"), ("passphrase", "hunt")],
    ),
    "just out of reach": (f"user=ann{' ' * 297}pwd=hunt", []),
    "no secret": ("user=ann host=db.example", []),
    "three parts": (
        "DB_HOST=db.example\nDB_USER=ann\nDB_PASS=h!nt",
        [("host", "db.example"), ("user", "ann"), ("passphrase", "h!nt")],
    ),
    "a url": (
        "see postgres://ann:hunt@db.example:5432/shop",
        [
            ("url_user", "ann"),
            ("url_password", "hunt"),
            ("url_host", "db.example:5432"),
        ],
    ),
    "the end of a long text": (
        f"{prose(1, 400_000)} secret:abcdef",
        [("assign", "abcdef")],
    ),
    "many parts": (
        "user=ann pwd=hunt " * 5_000,
        [("user", "ann"), ("passphrase", "hunt")] * 5_000,
    ),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def spans(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES.values())]
    )
    return {
        list(CASES)[row.doc_id]: row.spans for row in find_secrets(docs_df).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_low_confidence_matches_are_reported_only_when_paired(spans, case):
    text, expected = CASES[case]
    assert [
        (span.kind, text[span.start : span.end]) for span in spans[case]
    ] == expected


def test_paired_spans_reference_each_other(spans):
    access_span, secret_span = spans["a bare key with its identifier"]
    assert (access_span.partner, secret_span.partner) == (
        secret_span.start,
        access_span.start,
    )
    assert spans["an assignment"][0].partner is None


def test_redaction_removes_all_detectable_secrets(spark):
    texts = [
        f'a token = "{FAKE_HEX_TOKEN}" b',
        "ftp://ann:hunt@db.example/x",
        "clean",
        "",
        None,
    ]
    redacted_df = make_documents_df(spark, list(enumerate(texts))).withColumn(
        "text", redacted(F.col("text"))
    )
    assert [row.text for row in redacted_df.collect()] == [
        'a token = "[REDACTED]" b',
        "ftp://[REDACTED]:[REDACTED]@[REDACTED]/x",
        *texts[2:],
    ]
    assert not any(row.spans for row in find_secrets(redacted_df).collect())


def test_returns_one_result_per_row_including_duplicate_and_null_ids(spark):
    actual = find_secrets(
        make_documents_df(
            spark, [(1, FAKE_HEX_TOKEN), (1, FAKE_HEX_TOKEN), (None, FAKE_HEX_TOKEN)]
        )
    ).collect()
    assert [(row.doc_id, len(row.spans)) for row in actual] == [
        (1, 1),
        (1, 1),
        (None, 1),
    ]
    assert find_secrets(make_documents_df(spark, [])).collect() == []
