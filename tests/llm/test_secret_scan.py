"""All credentials in this module are fake test values."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, queries_sql, secret_scan
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ask,
    make_df,
    add_conflicting_columns,
    write_tables,
)
from tests.support.datasets import assert_same_rows

HEX_SECRET = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_literals(text):
    return [
        text[x.start : x.end]
        for x in secret_scan.scan_text(text)
        if x.kind == "literal"
    ]


def test_counts_match_sql_and_prose_has_no_literal_findings(spark, usual_dir):
    rows = queries.secret_findings(spark, usual_dir).collect()
    assert_same_rows(
        (row[:4] for row in rows), ask(usual_dir, queries_sql.SECRET_COUNTS)
    )
    assert any(row.spans for row in rows) and not any(
        "literal" in row.spans for row in rows
    )


def test_spans_use_code_point_offsets_and_sort_by_start_and_kind(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=[
            (1, f'😀 Token: "{HEX_SECRET}" {FAKE_ACCESS_KEY} private_key="n0t real"')
        ],
    )
    base_spans = "assign:2:42,hex:10:42,access:44:64"
    expected = (
        1,
        1,
        1,
        1,
        sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},literal:78:86",
    )
    assert queries.secret_findings(spark, data_dir).collect() == [expected]


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    spans_by_text = {
        None: "",
        "token=short": "",
        "token=sixsix": "assign:0:12",
        "é {'db_PASSWD'  :  'n0t-real'}": "assign:7:28",
        f"secret=short apikey={FAKE_ACCESS_KEY}": "assign:13:40,access:20:40",
        f"{HEX_SECRET}api_key=token=n0t-real": "hex:0:33,assign:32:54",
    }
    expected = [
        (
            doc_id,
            *map(spans.count, REFERENCE_PATTERNS),
            sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, spans in enumerate(spans_by_text.values())
    ]
    data_dir = write_tables(tmp_path, documents=list(enumerate(spans_by_text)))
    assert_same_rows(queries.secret_findings(spark, data_dir).collect(), expected)


def test_assignment_sorts_before_literal_with_same_start(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(1, 'pwd = "token=n0t-real and more"')]
    )
    assert (
        queries.secret_findings(spark, data_dir).first().spans
        == "assign:7:21,literal:7:30"
    )


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"=: '\"\né+",
                "toKen",
                "ſecret",
                "api_key",
                HEX_SECRET[:12],
                FAKE_ACCESS_KEY[:10],
            ]
        )
    )
)
def test_base_findings_equal_regex_matches_meeting_min_length(parts):
    text = "".join(parts)
    expected = [
        (kind, *match.span(1))
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    assert_same_rows(
        (x[:3] for x in secret_scan.scan_text(text) if x.kind != "literal"), expected
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('db_pwd = "n0t real!"', ["n0t real!"]),
        ('{"clientSecretValue": "n0t real!", "user": "ana lee"}', ["n0t real!"]),
        ("export SIGNING_KEY=n0t-real!", ["n0t-real!"]),
        ("auth:\n  passphrase: n0t-real!\n", ["n0t-real!"]),
        ("config['pwd'] => 'n0t \\' real'", ["n0t \\' real"]),
        ('let pwd: &str = r"n0t real!";', ["n0t real!"]),
        ('#define MASTER_KEY "n0t real!"', ["n0t real!"]),
        (
            '<Pwd>n0t-real!</Pwd><add key="dbPass" value="n0r this"/>',
            ["n0t-real!", "n0r this"],
        ),
        ("FROM base\nENV DB_PWD n0t-real!\nENV PORT 54321-2", ["n0t-real!"]),
        (
            "env:\n- name: DB_PWD\n  value: n0t-real!\n- name: HOST\n  value: db-1.x",
            ["n0t-real!"],
        ),
        ('[{"name":"DB_PWD","value":"n0t real!"}]', ["n0t real!"]),
        (
            "define('DB_PWD', 'n0t real!'); define('DB_USER', 'ana lee1');",
            ["n0t real!"],
        ),
        ('a = "n0t real!"; settings.put("db.pwd", a);', ["n0t real!"]),
        ('pool.setUser("ana lee1").setPassword("n0t real!");', ["n0t real!"]),
        (
            'shared: &first "n0t real!"\nother: &second "unused 1"\npwd: *first',
            ["n0t real!"],
        ),
        (
            'x = os.getenv("DB_PWD", "n0t real!"); y = os.getenv("HOST", "db-1.x")',
            ["n0t real!"],
        ),
        (
            'x = os.environ.get("DB_PWD", "n0t real!"); y = form.get("pwd", None)',
            ["n0t real!"],
        ),
        ("login --user ana-lee1 --password n0t-real! --pwd --verbose=1", ["n0t-real!"]),
        (
            "curl -H 'Authorization: Bearer n0t.real' -H 'Accept: text/x-1'",
            ["n0t.real"],
        ),
        (
            "tls:\n  private_key: |\n    n0t\n    Real\n  host: db-1.x",
            ["n0t\n    Real"],
        ),
        ("settings: |-\n  port=1\n  db.pwd=n0t-real!\nhost: db-1.x", ["n0t-real!"]),
        ('a = "n0t real!"\nurl = f"db://ana:{a}@example.org:5432/x"', ["n0t real!"]),
        ("db://ana:${DB_PWD}@example.org http://example.org:8080/ana1@home", []),
        ('fields = ("pwd", "last_login1"); print("pwd", "is Wrong 1")', []),
        ('url = "Server=db;Pwd=n0t-real!;Port=1"', ["n0t-real!"]),
        ('a = "n0t"\nb = a + "real"\nc = "unused 1"\nself.pwd = b', ["n0t", "real"]),
        ('A="n0t real"\nDB_PASS="${A}x"', ["n0t real", "x"]),
        ('a = "st4le one"\na = "fr3sh one"\npwd = a\na = "l4ter one"', ["fr3sh one"]),
        ('pwd = "n0t"\npwd += "real"', ["n0t", "real"]),
        ('pwd = """n0t\nreal"""', ["n0t\nreal"]),
        ('pwd = os.getenv("DB_PWD_1")\npwd == "n0t real!"\npwd = other_name', []),
        ('pwd = "<your pwd>"; pwd = "xxxxxxxx"; pwd = "${DB_PWD}"', []),
        (
            'password_file = "/etc/pwd1"; public_key = "n0t real!"; monkey = "n0t real!"',
            [],
        ),
    ],
)
def test_detects_literals_that_flow_into_sensitive_names(text, expected):
    assert find_literals(text) == expected


def test_scans_adversarial_input_in_linear_time():
    assert find_literals(
        'a = "n0t"\n' + "a = a + a\n" * 20_000 + "pwd = a\n" * 20_000
    ) == ["n0t"]
    for fragment in (
        "a",
        "a=",
        "a='",
        'a="""b" ',
        "a: ",
        "<a>",
        "-",
        " ",
        "a=b+",
        "a=`b` ",
    ):
        assert find_literals(fragment * 50_000) == []
    for fragment in ("name: a ", "ENV ", "put('a', ", ".setA", ".setA(", "a: &b "):
        assert find_literals(fragment * 20_000) == []
    for fragment in ("a: |\n ", "--a ", "://a:", ".get('a', ", "a: Bearer "):
        assert find_literals(fragment * 20_000) == []


def test_repeatedly_assigned_constant_is_scored_once(monkeypatch):
    calls, original = [], secret_scan.plausibility
    monkeypatch.setattr(
        secret_scan, "plausibility", lambda x: calls.append(x) or original(x)
    )
    assert find_literals("a = n0t-real!\n" + "pwd = a\n" * 1_000) == ["n0t-real!"]
    assert len(calls) == 1


def test_masks_url_password_without_sensitive_name(spark):
    docs = make_df(spark, [(1, "see db://ana:n0t-real!@example.org/x")])
    assert (
        secret_scan.mask_secrets(docs).first().text
        == "see db://ana:[REDACTED]@example.org/x"
    )


def test_masking_changes_only_detected_secrets(spread):
    rows = [
        (50, f"é token={HEX_SECRET}, pwd='n0t real'", "en", "web", 99),
        (51, "a secret", "en", "web", 99),
    ]
    docs = add_conflicting_columns(make_df(spread, [*rows, *EDGE_CASE_ROWS]))
    masked_df = secret_scan.mask_secrets(docs)
    assert masked_df.dtypes == docs.dtypes
    redacted = "é token=[REDACTED], pwd='[REDACTED]'"
    expected = [
        (50, redacted, len(redacted)),
        (51, "a secret", 99),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    assert_same_rows(masked_df.select("doc_id", "text", "n_chars").collect(), expected)
    assert [row.secrets for row in secret_scan.find_secrets(masked_df).collect()] == [
        []
    ] * len(expected)


def test_decimals_calls_and_named_checksums_are_reported_but_not_masked(spark):
    # This is a fake digest.
    digest = "0123456789abcdef" * 2
    false_positives = [
        "pi = 3.141592653589793238462643383279",
        "token = tokenizer.next_token()",
    ]
    false_positives += [f"This reverts commit {digest}.", f"SHA-256: {digest}"]
    secret_templates = [
        "found {} here",
        'merge.pwd = "{}"',
        "fix token={}",
        "commit\n{}",
    ]
    docs = make_df(
        spark,
        list(
            enumerate(
                [*false_positives, *(text.format(digest) for text in secret_templates)]
            )
        ),
    )
    assert all(row.secrets for row in secret_scan.find_secrets(docs).collect())
    masked_texts = [
        row.text for row in sorted(secret_scan.mask_secrets(docs).collect())
    ]
    assert masked_texts == [
        *false_positives,
        *(text.format("[REDACTED]") for text in secret_templates),
    ]


@pytest.mark.parametrize(
    ("text", "secret"),
    [
        # These credentials are fake.
        ("db_pass: madeupmadeupmadeupmade", "madeupmadeupmadeupmade"),
        ('user, pwd = "Ana-Lee-7", "n0t real!"', "n0t real!"),
        ('  a, b := "n0t real!", "Other-7"\npwd = a', "n0t real!"),
        ('Hello, pwd = "n0t real!"', "n0t real!"),
    ],
)
def test_handles_passphrases_and_tuple_assignments(text, secret):
    assert [text[x.start : x.end] for x in secret_scan.scan_text(text)] == [secret]
