import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conferente.llm import queries
from conferente.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    all_of,
    any_of,
    build_trigram_query,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, to_tuples

# All credentials in this file are fake test data.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 3
TEXTS = [
    f'😀é token = "{HEX}" and {ACCESS}',
    f"PassWD:12345678 passwd:1234567 API_KEY'  =  '{ACCESS} apikey={HEX[1:]}",
    "token=token = abcdefghij secret\t= abcdefghij ſecret=abcdefghij",
    f"{ACCESS[:-1]} AKIA{ACCESS} {ACCESS.lower()} {HEX.upper()} g{HEX}{HEX}g",
    *("x" * (2**16 - shift) + f" {ACCESS}" for shift in range(1, 6)),
    "secret=abcdefgh " * 5_000,
    *EDGE_CASE_TEXTS,
]
OTHER_KINDS = {
    "github": "ghp_" + "Test" * 9,
    "slack": "xoxb-" + "test-" * 3,
    "stripe": "sk_live_" + "Test" * 4,
    "google": "AIza" + "Tests" * 7,
    "jwt": "eyJtesttest.eyJtesttest.test",
    "bearer": "Bearer " + "Test" * 5,
    "url_login": "db://user:test@host.example",
    "private_key": "-----BEGIN PRIVATE KEY-----\nTest\n-----END PRIVATE KEY-----",
}


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", all_of(["aki", "kia"])),
        ("a[bc]d.*xyz", all_of([any_of(["abd", "acd"]), "xyz"])),
        ("abc?d", any_of(["abd", all_of(["abc", "bcd"])])),
        ("(ab){2,}", all_of(["aba", "bab"])),
        ("abc|x", MATCH_ALL),
        ("[0-9a-f]{32,}", MATCH_ALL),
        (r"\p{Lu}abc", MATCH_ALL),
        ("[a[b]]cd", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


patterns = st.recursive(
    st.sampled_from(["a", "ab", "Bca", "abc", "[ab]", "[^a]", ".", r"\b", "(?!c)"]),
    lambda children: st.builds("{}{}".format, children, children)
    | st.builds("({}|{})".format, children, children)
    | st.builds(
        "(?:{}){}".format,
        children,
        st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}"]),
    ),
    max_leaves=6,
)


@given(patterns, st.lists(st.text("abcB", max_size=10), min_size=20))
@settings(deadline=None, max_examples=200)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(matches_query(query, text) for text in texts if re.search(pattern, text))
